WITH totals AS MATERIALIZED (
    SELECT company, year, sum(total_laid_off) AS jobs FROM $fact_view GROUP BY ALL
),
grid AS (
    SELECT
        firms.company, years.year, first_year, jobs,
        lag(jobs) OVER (PARTITION BY firms.company ORDER BY years.year) AS jobs_before
    FROM (SELECT company, min(year) AS first_year FROM totals GROUP BY company) AS firms
    CROSS JOIN (SELECT DISTINCT year FROM totals) AS years
    LEFT JOIN totals ON totals.company IS NOT DISTINCT FROM firms.company AND totals.year = years.year
),
moves AS (
    SELECT
        company, year, coalesce(jobs, 0) - coalesce(jobs_before, 0) AS change,
        CASE
            WHEN jobs IS NULL THEN 'stopped'
            WHEN jobs_before IS NOT NULL THEN 'continued'
            WHEN year = first_year THEN 'first_time'
            ELSE 'resumed'
        END AS driver
    FROM grid
    WHERE year > (SELECT min(year) FROM totals) AND coalesce(jobs, jobs_before) IS NOT NULL
)
SELECT
    year, driver, count(*) AS companies, sum(change) AS total_change,
    first(company ORDER BY abs(change) DESC, company NULLS LAST) AS top_company,
    first(change ORDER BY abs(change) DESC, company NULLS LAST) AS top_company_change
FROM moves
GROUP BY year, driver
