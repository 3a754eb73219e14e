SELECT
    company, country, total_laid_off, layoff_events, avg_per_event,
    first_layoff_date AS first_event, last_layoff_date AS last_event
FROM $company_summary
WHERE industry = 'Hardware'
ORDER BY total_laid_off DESC, company, country
LIMIT 10
