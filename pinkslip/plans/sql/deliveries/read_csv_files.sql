SELECT
    record_id, company, industry, country, stage, date,
    numbers[1] AS total_laid_off,
    numbers[2] AS percentage_laid_off,
    numbers[3] AS funds_raised,
    hq_city, source_url
FROM $judged_records
WHERE reject_reason IS NULL
