SELECT year_month, year, monthly_total AS total_laid_off, rolling_3m_avg AS rolling_3m
FROM $monthly_trend
ORDER BY year_month
