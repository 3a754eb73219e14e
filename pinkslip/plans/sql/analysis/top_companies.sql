SELECT company, country, sum(jobs) AS total_layoffs, count(*) AS total_events, max(date) AS most_recent_event
FROM $counted
GROUP BY ALL
ORDER BY total_layoffs DESC, company, country
LIMIT 20
