SELECT *
FROM layoffs_raw
WHERE coalesce(total_laid_off, percentage_laid_off) IS NULL
ORDER BY ALL
LIMIT 10
