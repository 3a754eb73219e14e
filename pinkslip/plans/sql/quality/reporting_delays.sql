WITH entries AS (SELECT report_id, min(changed_at) AS entered_at FROM layoff_feed WHERE NOT retracted GROUP BY ALL)
SELECT
    year_month,
    count(*) AS reports,
    count(*) FILTER (delay <= 1) AS entered_by_day_1,
    count(*) FILTER (delay <= 7) AS entered_by_day_7,
    count(*) FILTER (delay <= 30) AS entered_by_day_30,
    max(delay)::INT AS longest_delay_days
FROM (SELECT year_month, entered_at::DATE - date::DATE AS delay FROM $counting_reports JOIN entries USING (report_id))
GROUP BY year_month
ORDER BY year_month
