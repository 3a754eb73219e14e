SELECT max(company) AS top_company_name, max(total_laid_off) AS top_company_layoffs
FROM $mart_company_rankings
WHERE rank = 1
