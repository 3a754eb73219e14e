SELECT
    nullif(company, '') AS company, nullif(industry, '') AS industry,
    nullif(country, '') AS country, nullif(stage, '') AS stage,
    date, year, month, year_month, total_laid_off, percentage_laid_off, funds_raised_millions
FROM $reported
