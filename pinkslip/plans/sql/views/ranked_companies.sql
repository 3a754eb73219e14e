SELECT
    company, country, industry, total_laid_off, layoff_events, avg_per_event,
    first_layoff_date AS first_layoff, last_layoff_date AS last_layoff,
    row_number() OVER (ORDER BY total_laid_off DESC, company, country, industry) AS rank
FROM $company_summary
QUALIFY rank <= 30
ORDER BY rank
