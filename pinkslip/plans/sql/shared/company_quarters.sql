-- The facts summed per company, segment and quarter.
SELECT company, industry, country, year, quarter, sum(total_laid_off) AS jobs, count(*) AS events
FROM $fact_view
GROUP BY ALL
