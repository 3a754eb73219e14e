SELECT *, round(10000 * total_laid_off / nullif(sum(total_laid_off) OVER (), 0)) / 100 AS pct_of_global
FROM (
    SELECT
        country, sum(layoff_events)::BIGINT AS layoff_events,
        count(DISTINCT company) AS companies_affected, sum(total_laid_off) AS total_laid_off
    FROM $company_summary
    GROUP BY ALL
)
