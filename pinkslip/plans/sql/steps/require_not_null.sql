SELECT * FROM layoffs_raw WHERE date IS NOT NULL AND total_laid_off IS NOT NULL
