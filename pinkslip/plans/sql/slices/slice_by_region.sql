SELECT
    industry, year, sum(jobs) AS total_laid_off, sum(events)::BIGINT AS layoff_events,
    round(sum(jobs) / sum(events)) AS avg_per_event
FROM $company_quarters
WHERE country = 'United States' AND year IN (2022, 2023)
GROUP BY ALL
ORDER BY year, total_laid_off DESC, industry
