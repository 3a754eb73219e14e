SELECT
    record_id, company, industry, country, stage, date, year, month, year_month,
    total_laid_off, percentage_laid_off, funds_raised_millions
FROM $clean_for_reporting
