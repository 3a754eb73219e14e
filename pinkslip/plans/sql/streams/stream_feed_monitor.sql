SELECT
    changed_at::DATE AS change_day,
    count(*) AS changes,
    count(*) FILTER (retracted) AS retractions,
    count(*) FILTER (NOT retracted AND coalesce(total_laid_off, percentage_laid_off) IS NULL) AS no_figures,
    count(*) FILTER (NOT retracted AND $parsed_date IS NULL) AS undated,
    count(*) FILTER (NOT retracted AND company IS NULL) AS no_company
FROM (SELECT DISTINCT * FROM layoff_feed)
GROUP BY ALL
