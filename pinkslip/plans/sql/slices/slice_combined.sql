SELECT * RENAME (jobs AS total_laid_off, events AS layoff_events), round(jobs / events) AS avg_per_event
FROM $company_quarters
WHERE regexp_matches(country, '\A[Uu][Nn][Ii][Tt][Ee][Dd]') AND year IN (2022, 2023)
ORDER BY jobs DESC, company, industry, country, year, quarter
