SELECT
    country, total_laid_off, layoff_events, companies_affected AS companies, pct_of_global,
    row_number() OVER (ORDER BY total_laid_off DESC, country) AS rank
FROM $country_summary
ORDER BY rank
