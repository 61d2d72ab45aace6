SELECT * EXCLUDE (level_unit, first_name, last_name, code, service_type) FROM raw_export
