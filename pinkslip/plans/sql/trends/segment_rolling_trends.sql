SELECT *, rolling_3m_avg = max(rolling_3m_avg) OVER (PARTITION BY country, industry) AS is_peak
FROM (
    SELECT *, round(avg(monthly_total) OVER recent) AS rolling_3m_avg
    FROM (SELECT country, industry, year_month, sum(total_laid_off) AS monthly_total FROM $fact_view GROUP BY ALL)
    WINDOW recent AS (PARTITION BY country, industry ORDER BY year_month ROWS 2 PRECEDING)
)
