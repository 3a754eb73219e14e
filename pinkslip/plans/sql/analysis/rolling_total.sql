SELECT
    year_month AS month,
    monthly_total AS monthly_layoffs,
    sum(monthly_total) OVER (ORDER BY year_month ROWS 2 PRECEDING) AS rolling_3_month_total
FROM $monthly_trend
ORDER BY year_month
