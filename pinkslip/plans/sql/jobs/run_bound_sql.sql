SELECT country, year, sum(jobs) AS total_laid_off, sum(events)::BIGINT AS layoff_events
FROM $company_quarters
WHERE year IN (2022, 2023) AND country IN ('United States', 'Côte d''Ivoire', 'x'' OR ''a''=''a')
GROUP BY ALL
