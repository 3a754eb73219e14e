WITH pairs AS MATERIALIZED (
    SELECT
        request_id, top_n, fact.*, total_laid_off AS jobs,
        fact.industry = request.industry AS is_industry,
        fact.country = request.country AS is_country,
        year BETWEEN year_start AND year_end AS in_years,
        translate(fact.industry, $capitals, lower($capitals))
            LIKE translate(request.industry, $capitals, lower($capitals))
        AND translate(fact.country, $capitals, lower($capitals))
            LIKE translate(request.country, $capitals, lower($capitals)) AS in_patterns
    FROM slice_requests AS request, $fact_view AS fact
),
answers AS (
    SELECT
        request_id, 'slice_by_sector' AS slice, company, country, sum(jobs) AS total_laid_off,
        count(*) AS layoff_events, round(avg(jobs)) AS avg_per_event, min(date) AS first_event, max(date) AS last_event
    FROM pairs WHERE is_industry GROUP BY request_id, top_n, company, country
    QUALIFY top_n < 0 OR row_number() OVER (PARTITION BY request_id ORDER BY sum(jobs) DESC, company, country) <= top_n
    UNION ALL BY NAME
    SELECT
        request_id, 'slice_by_region' AS slice, industry, year, sum(jobs) AS total_laid_off,
        count(*) AS layoff_events, round(avg(jobs)) AS avg_per_event
    FROM pairs WHERE is_country AND in_years GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        request_id, 'slice_by_timeline' AS slice, year, quarter, industry, sum(jobs) AS total_laid_off,
        count(*) AS layoff_events, count(DISTINCT company) AS companies_affected
    FROM pairs WHERE in_years GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        request_id, 'slice_combined' AS slice, company, industry, country, year, quarter, sum(jobs) AS total_laid_off,
        count(*) AS layoff_events, round(avg(jobs)) AS avg_per_event
    FROM pairs WHERE in_patterns AND in_years GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        request_id, 'slice_rolling_trend' AS slice, year_month, sum(jobs) AS monthly_total,
        round(avg(sum(jobs)) OVER (PARTITION BY request_id ORDER BY year_month ROWS 2 PRECEDING)) AS rolling_3m_avg
    FROM pairs WHERE in_patterns GROUP BY request_id, year_month
)
SELECT
    request_id, slice, company, industry, country, year, quarter, year_month, total_laid_off, layoff_events,
    companies_affected, avg_per_event, first_event, last_event, monthly_total, rolling_3m_avg
FROM answers
