SELECT
    industry,
    count(*) AS companies,
    sum(jobs) AS total_laid_off,
    max(jobs) / sum(jobs) AS top_company_share,
    min(place) FILTER (5 * so_far >= 4 * in_all) AS companies_for_80_pct
FROM (
    SELECT
        *,
        row_number() OVER by_size AS place,
        sum(jobs) OVER by_size AS so_far,
        sum(jobs) OVER (PARTITION BY industry) AS in_all
    FROM (SELECT industry, company, sum(total_laid_off) AS jobs FROM $fact_view GROUP BY ALL)
    WHERE company IS NOT NULL AND jobs > 0
    WINDOW by_size AS (PARTITION BY industry ORDER BY jobs DESC, company)
)
GROUP BY industry
