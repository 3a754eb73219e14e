SELECT
    industry, year, sum(total_laid_off)::BIGINT AS total_layoffs, count(*) AS total_events,
    count(DISTINCT [company]) AS total_companies, avg(total_laid_off) AS avg_layoffs_per_event
FROM $reported
GROUP BY CUBE (industry, year)
HAVING count(*) > 0
