SELECT DISTINCT row_count, column_count FROM $column_info
