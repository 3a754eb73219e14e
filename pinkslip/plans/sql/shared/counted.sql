-- The clean events that have a headcount, dated or not.
SELECT *, total_laid_off AS jobs FROM $clean_for_analysis WHERE jobs IS NOT NULL
