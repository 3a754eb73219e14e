SELECT
    count(*) AS total_rows,
    count(*) - count(coalesce(total_laid_off, percentage_laid_off)) AS missing_rows,
    round_even(10000 * missing_rows / nullif(total_rows, 0), 0) / 100 AS missing_pct
FROM layoffs_raw
