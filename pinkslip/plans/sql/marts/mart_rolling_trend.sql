SELECT
    *,
    rolling_3m = max(rolling_3m) OVER () AS rolling_3m_peak,
    strptime(year_month, '%Y-%m') AS date,
    year_month[:4]::INT AS year
FROM (
    SELECT *, round_even(avg(total_laid_off) OVER (ORDER BY year_month ROWS 2 PRECEDING), 0)::BIGINT AS rolling_3m
    FROM (SELECT year_month, sum(total_laid_off)::BIGINT AS total_laid_off FROM $reported GROUP BY ALL)
)
ORDER BY year_month
