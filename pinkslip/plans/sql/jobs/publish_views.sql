SELECT 'v_layoffs_clean' AS view_name, count(*) AS row_count, sum(total_laid_off) AS total_laid_off
FROM $fact_view
UNION ALL SELECT 'v_company_summary', count(*), sum(total_laid_off) FROM $company_summary
UNION ALL SELECT 'v_industry_summary', count(*), sum(total_laid_off) FROM $industry_summary
UNION ALL SELECT 'v_country_summary', count(*), sum(total_laid_off) FROM $country_summary
UNION ALL SELECT 'v_monthly_trend', count(*), sum(monthly_total) FROM $monthly_trend
