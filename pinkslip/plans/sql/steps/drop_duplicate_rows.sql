SELECT DISTINCT * FROM layoffs_raw
