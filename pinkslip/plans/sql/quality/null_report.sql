SELECT
    column_name,
    row_count - non_null AS null_count,
    round_even(10000 * null_count / row_count, 0) / 100 AS null_pct
FROM $column_info
WHERE non_null < row_count
ORDER BY null_count DESC, position
