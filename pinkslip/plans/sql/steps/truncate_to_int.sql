SELECT * REPLACE (try_cast(trunc(total_laid_off) AS BIGINT) AS total_laid_off) FROM layoffs_raw
