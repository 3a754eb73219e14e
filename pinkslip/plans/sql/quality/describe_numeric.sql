SELECT
    column_name,
    count(value) AS value_count,
    avg(value) AS mean,
    stddev_samp(value) AS stddev,
    min(value) AS min,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max
FROM (VALUES ('total_laid_off'), ('percentage_laid_off'), ('funds_raised')) AS numbers (column_name)
LEFT JOIN (UNPIVOT layoffs_raw ON total_laid_off, percentage_laid_off, funds_raised) ON name = column_name
GROUP BY column_name
