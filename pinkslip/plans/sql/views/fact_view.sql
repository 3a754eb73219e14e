SELECT
    company, industry, country, stage, date,
    year(date)::INT AS year,
    month(date)::INT AS month,
    strftime(date, '%Y-%m') AS year_month,
    'Q' || quarter(date) AS quarter,
    total_laid_off, percentage_laid_off,
    funds_raised AS funds_raised_millions
FROM $counted
WHERE date IS NOT NULL
