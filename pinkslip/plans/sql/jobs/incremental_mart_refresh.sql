WITH layoffs_raw AS MATERIALIZED $delivered_events
SELECT * FROM $mart_yearly_trend
ORDER BY year
