SELECT
    *,
    total_laid_off - lag(total_laid_off) OVER years AS yoy_change,
    round(10000 * yoy_change / nullif(lag(total_laid_off) OVER years, 0)) / 100 AS yoy_pct_change
FROM (
    SELECT
        year, sum(total_laid_off) AS total_laid_off, count(*) AS layoff_events,
        count(DISTINCT company) AS companies
    FROM $fact_view
    GROUP BY ALL
)
WINDOW years AS (ORDER BY year)
ORDER BY year
