SELECT column_name, number_text, count(*) AS cell_count, parsed
FROM (
    SELECT
        unnest(['total_laid_off', 'percentage_laid_off', 'funds_raised']) AS column_name,
        unnest(number_texts) AS number_text,
        unnest(numbers) AS parsed
    FROM $judged_records
    WHERE reject_reason IS NULL
)
WHERE number_text IS NOT NULL
GROUP BY ALL
