WITH analysis AS (
    SELECT year_month, count(*) AS analysis_events, sum(total_laid_off) AS analysis_total
    FROM $fact_view
    GROUP BY ALL
),
reporting AS (
    SELECT year_month, count(*) AS reporting_events, sum(total_laid_off)::BIGINT AS reporting_total
    FROM $reported
    GROUP BY ALL
),
untouched AS (
    SELECT strftime($parsed_date, '%Y-%m') AS year_month, sum(total_laid_off) AS raw_total
    FROM layoffs_raw
    GROUP BY ALL
)
SELECT
    * EXCLUDE (raw_total),
    raw_total - analysis_total AS repeat_effect,
    reporting_total - raw_total AS truncation_effect
FROM analysis JOIN reporting USING (year_month) JOIN untouched USING (year_month)
