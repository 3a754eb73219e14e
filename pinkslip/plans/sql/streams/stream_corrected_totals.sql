SELECT industry, year, count(*) AS layoff_events, sum(total_laid_off)::BIGINT AS total_laid_off
FROM $counting_reports
GROUP BY ALL
