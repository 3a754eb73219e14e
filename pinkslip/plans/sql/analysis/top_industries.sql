SELECT * FROM $totals_by_industry
ORDER BY total_layoffs DESC, industry
LIMIT 15
