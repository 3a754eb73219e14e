WITH layoffs_raw AS MATERIALIZED $delivered_events
SELECT mart, row_count, total::BIGINT AS total_laid_off
FROM (
    SELECT 'mart_fact', count(*), sum(total_laid_off) FROM $mart_fact
    UNION ALL SELECT 'mart_company_rankings', count(*), sum(total_laid_off) FROM $mart_company_rankings
    UNION ALL SELECT 'mart_country_summary', count(*), sum(total_laid_off) FROM $mart_country_summary
    UNION ALL SELECT 'mart_industry_summary', count(*), sum(total_laid_off) FROM $mart_industry_summary
    UNION ALL SELECT 'mart_yearly_trend', count(*), sum(total_laid_off) FROM $mart_yearly_trend
    UNION ALL SELECT 'mart_rolling_trend', count(*), sum(total_laid_off) FROM $mart_rolling_trend
) AS marts (mart, row_count, total)
