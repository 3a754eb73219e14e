WITH early_changes AS (SELECT * FROM layoff_feed WHERE changed_at < '2023-02-01'),
states AS (
    (WITH layoff_feed AS (SELECT * FROM early_changes) SELECT false AS is_now, * FROM $counting_reports)
    UNION ALL
    SELECT true, * FROM $counting_reports
)
SELECT
    year_month,
    count(*) FILTER (NOT is_now) AS events_then,
    sum(if(is_now, 0, total_laid_off))::BIGINT AS total_then,
    count(*) FILTER (is_now) AS events_now,
    sum(if(is_now, total_laid_off, 0))::BIGINT AS total_now,
    total_now - total_then AS restatement
FROM states
GROUP BY year_month
