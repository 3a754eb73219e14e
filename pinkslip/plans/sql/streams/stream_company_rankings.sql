SELECT * FROM $mart_company_rankings
