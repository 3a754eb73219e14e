-- The current reports that have a date and a headcount.
WITH layoffs_raw AS $merge_corrections
SELECT * FROM $reported
