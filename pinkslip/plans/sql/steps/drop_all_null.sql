SELECT * FROM layoffs_raw WHERE coalesce(total_laid_off, percentage_laid_off) IS NOT NULL
