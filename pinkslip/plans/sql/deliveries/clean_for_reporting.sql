WITH layoffs_raw AS MATERIALIZED $read_csv_files
SELECT * FROM $reported
