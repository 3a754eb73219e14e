SELECT *, round(avg(monthly_total) OVER (ORDER BY year_month ROWS 2 PRECEDING)) AS rolling_3m_avg
FROM (SELECT year_month, year, month, sum(total_laid_off) AS monthly_total FROM $fact_view GROUP BY ALL)
