SELECT * FROM raw_export WHERE class_type IS DISTINCT FROM 'Staff Appointment'
