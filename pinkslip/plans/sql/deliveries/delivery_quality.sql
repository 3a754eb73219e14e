SELECT
    file_id,
    count(record_id) AS records,
    count(reject_reason) AS rejected,
    coalesce(sum(list_count(number_texts) - list_count(numbers)) FILTER (reject_reason IS NULL), 0)::BIGINT
        AS junk_numbers,
    count(date) FILTER (reject_reason IS NULL AND $parsed_date IS NULL) AS bad_dates,
    count(*) FILTER (reject_reason IS NULL AND $parsed_date IS NOT NULL AND numbers[1] IS NOT NULL) AS usable
FROM layoff_files LEFT JOIN $judged_records USING (file_id)
GROUP BY file_id
