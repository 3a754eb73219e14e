WITH facts AS MATERIALIZED $fact_view,
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)) AS first_day
    FROM facts
),
grid AS (
    SELECT industry, strftime(first_day, '%Y-%m') AS year_month
    FROM (SELECT DISTINCT industry FROM facts), months
),
monthly AS (
    SELECT industry, year_month, coalesce(sum(total_laid_off), 0) AS monthly_total
    FROM grid LEFT JOIN facts USING (industry, year_month)
    GROUP BY ALL
)
SELECT *, round(avg(monthly_total) OVER recent) AS rolling_3m_avg
FROM monthly
WINDOW recent AS (PARTITION BY industry ORDER BY year_month ROWS 2 PRECEDING)
