SELECT * FROM $full_company_ranking WHERE rank <= 30
ORDER BY rank
