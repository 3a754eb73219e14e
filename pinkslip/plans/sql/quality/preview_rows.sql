SELECT *
FROM layoffs_raw
ORDER BY
    total_laid_off DESC,
    company, industry, country, stage, date, percentage_laid_off, funds_raised, hq_city, source_url
LIMIT 10
