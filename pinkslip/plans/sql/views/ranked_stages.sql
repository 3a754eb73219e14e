SELECT
    stage,
    sum(jobs) AS total_laid_off,
    count(*) AS layoff_events,
    count(DISTINCT company) AS companies,
    count(DISTINCT company) FILTER (percentage_laid_off IN (1, 100)) AS companies_closed,
    round(avg(jobs)) AS avg_per_event,
    row_number() OVER (ORDER BY sum(jobs) DESC, stage) AS rank
FROM $counted
WHERE date IS NOT NULL
GROUP BY stage
ORDER BY rank
