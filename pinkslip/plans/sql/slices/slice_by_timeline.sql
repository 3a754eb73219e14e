SELECT
    year, quarter, industry, sum(jobs) AS total_laid_off,
    count(DISTINCT company) AS companies_affected, sum(events)::BIGINT AS layoff_events
FROM $company_quarters
WHERE year IN (2022, 2023)
GROUP BY ALL
ORDER BY year, quarter, total_laid_off DESC, industry
