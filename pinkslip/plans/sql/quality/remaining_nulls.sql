WITH cleaned AS MATERIALIZED $clean_for_analysis
SELECT position, column_name, row_count - non_null AS null_count
FROM (WITH layoffs_raw AS (SELECT * FROM cleaned) SELECT * FROM $column_info)
WHERE non_null < row_count
ORDER BY position
