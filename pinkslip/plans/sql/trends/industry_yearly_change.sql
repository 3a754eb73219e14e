SELECT
    *,
    row_number() OVER (PARTITION BY year ORDER BY total_laid_off DESC, industry) AS rank,
    total_laid_off - lag(total_laid_off) OVER years AS yoy_change,
    round(10000 * yoy_change / nullif(lag(total_laid_off) OVER years, 0)) / 100 AS yoy_pct_change
FROM (SELECT industry, year, sum(total_laid_off) AS total_laid_off FROM $fact_view GROUP BY ALL)
WINDOW years AS (PARTITION BY industry ORDER BY year)
