-- The accepted records in the layout of the raw events.
SELECT * EXCLUDE (record_id) FROM $read_csv_files
