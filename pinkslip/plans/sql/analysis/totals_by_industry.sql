SELECT industry, sum(jobs) AS total_layoffs, count(*) AS total_events, round(avg(jobs)) AS avg_layoffs_per_event
FROM $counted
GROUP BY ALL
HAVING industry <> 'Unknown'
ORDER BY total_layoffs DESC, industry
