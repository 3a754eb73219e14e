WITH layoffs_raw AS MATERIALIZED $delivered_events,
stacked AS (
    SELECT 'top_companies' AS report, * RENAME (company AS label, country AS company_country) FROM $top_companies
    UNION ALL BY NAME
    SELECT 'totals_by_country' AS report, * RENAME (country AS label) FROM $totals_by_country
    UNION ALL BY NAME
    SELECT 'totals_by_industry' AS report, * RENAME (industry AS label) FROM $totals_by_industry
    UNION ALL BY NAME
    SELECT 'yearly_totals' AS report, * RENAME (year AS label) FROM $yearly_totals
    UNION ALL BY NAME
    SELECT 'rolling_total' AS report, * RENAME (month AS label, monthly_layoffs AS total_layoffs)
    FROM $rolling_total
)
SELECT
    report,
    row_number() OVER (
        PARTITION BY report
        ORDER BY if(report IN ('yearly_totals', 'rolling_total'), 0, total_layoffs) DESC, label, company_country
    ) AS position,
    label, company_country, total_layoffs, total_events,
    avg_layoffs_per_event, most_recent_event, rolling_3_month_total
FROM stacked
