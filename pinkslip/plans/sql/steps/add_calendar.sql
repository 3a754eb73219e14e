SELECT *, year(date)::INT AS year, strftime(date, '%Y-%m') AS month, strftime(date, '%Y-%m') AS year_month
FROM (SELECT * REPLACE ($parsed_date AS date) FROM layoffs_raw)
