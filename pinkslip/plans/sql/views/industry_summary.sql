SELECT
    industry, count(*) AS layoff_events, count(DISTINCT company) AS companies_affected,
    sum(jobs) AS total_laid_off, round(avg(jobs)) AS avg_per_event,
    round($mean_share_in_ten_thousandths) / 10000 AS avg_pct_laid_off,
    min(date) AS first_layoff_date, max(date) AS last_layoff_date
FROM $counted
WHERE date IS NOT NULL
GROUP BY ALL
