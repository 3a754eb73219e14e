SELECT *, round(avg(monthly_total) OVER (ORDER BY year_month ROWS 2 PRECEDING)) AS rolling_3m_avg
FROM (
    SELECT year_month, sum(total_laid_off) AS monthly_total
    FROM $fact_view
    WHERE translate(country, $capitals, lower($capitals)) = 'united states'
        AND translate(industry, $capitals, lower($capitals)) = 'hardware'
    GROUP BY ALL
)
ORDER BY year_month
