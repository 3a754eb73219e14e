SELECT country, total_laid_off, pct_of_global, rank, rank <= 5 AS in_top_five
FROM $mart_country_summary
WHERE rank <= 15
