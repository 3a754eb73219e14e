WITH facts AS MATERIALIZED $fact_view,
candidates (finding, subject, value) AS (
    SELECT 'top_country', country, sum(total_laid_off) FROM facts GROUP BY ALL
    UNION ALL SELECT 'top_company', company, sum(total_laid_off) FROM facts GROUP BY ALL
    UNION ALL SELECT 'peak_year', year_month[:4], sum(total_laid_off) FROM facts GROUP BY ALL
    UNION ALL SELECT 'severest_industry', industry, avg(total_laid_off) FROM facts GROUP BY ALL
    UNION ALL SELECT 'least_hit_industry', industry, sum(total_laid_off) FROM facts GROUP BY ALL
    UNION ALL SELECT 'peak_rolling_month', month, rolling_3_month_total FROM $rolling_total
)
SELECT *
FROM candidates
WHERE subject NOT IN ('', 'Unknown')
QUALIFY 1 = row_number() OVER (
    PARTITION BY finding ORDER BY if(finding = 'least_hit_industry', value, -value), subject
)
