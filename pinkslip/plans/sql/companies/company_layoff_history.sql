SELECT
    *,
    row_number() OVER in_time AS round_no,
    (event_day - lag(event_day) OVER in_time)::INT AS days_since_previous,
    sum(total_laid_off) OVER in_time AS running_total
FROM (
    SELECT company, date::DATE AS event_day, count(*) AS layoff_events, sum(total_laid_off) AS total_laid_off
    FROM $fact_view
    WHERE company <> ''
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY company ORDER BY event_day)
