SELECT date AS date_text, $parsed_date AS parsed, count(*) AS row_count
FROM layoffs_raw
WHERE date IS NOT NULL
GROUP BY date
