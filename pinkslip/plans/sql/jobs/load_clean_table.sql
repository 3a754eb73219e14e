WITH layoffs_raw AS MATERIALIZED $delivered_events
SELECT * FROM $clean_for_analysis
