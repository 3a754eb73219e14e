SELECT
    company, country, industry,
    count(*) AS layoff_events, sum(jobs) AS total_laid_off, round(avg(jobs)) AS avg_per_event,
    min(date) AS first_layoff_date, max(date) AS last_layoff_date,
    round($mean_share_in_ten_thousandths) / 10000 AS avg_pct_laid_off
FROM $counted
WHERE date IS NOT NULL
GROUP BY ALL
