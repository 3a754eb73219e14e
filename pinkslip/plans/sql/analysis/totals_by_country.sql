SELECT country, sum(jobs) AS total_layoffs, count(*) AS total_events, round(avg(jobs)) AS avg_layoffs_per_event
FROM $counted
GROUP BY ALL
HAVING country <> 'Unknown'
ORDER BY total_layoffs DESC, country
LIMIT 20
