-- The raw events after the reporting flow.
SELECT
    * EXCLUDE (happened_at)
    REPLACE (
        coalesce(industry, 'Unknown') AS industry,
        coalesce(country, 'Unknown') AS country,
        coalesce(stage, 'Unknown') AS stage,
        happened_at AS date,
        try_cast(trunc(total_laid_off) AS BIGINT) AS total_laid_off
    )
    RENAME (funds_raised AS funds_raised_millions),
    year(happened_at)::INT AS year,
    strftime(happened_at, '%Y-%m') AS month,
    strftime(happened_at, '%Y-%m') AS year_month
FROM (SELECT *, $parsed_date AS happened_at FROM layoffs_raw)
WHERE happened_at IS NOT NULL AND total_laid_off IS NOT NULL
