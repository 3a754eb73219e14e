SELECT
    industry, total_laid_off, layoff_events, companies_affected AS companies, avg_per_event, avg_pct_laid_off,
    row_number() OVER (ORDER BY total_laid_off DESC, industry) AS rank
FROM $industry_summary
ORDER BY rank
