SELECT * FROM raw_export WHERE teacher IS NOT NULL
