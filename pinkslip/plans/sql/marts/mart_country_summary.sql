SELECT
    *,
    round_even(10000 * total_laid_off / nullif(sum(total_laid_off) OVER (), 0), 0) / 100 AS pct_of_global,
    row_number() OVER (ORDER BY total_laid_off DESC, country) AS rank
FROM (
    SELECT
        country, sum(total_laid_off)::BIGINT AS total_laid_off, count(*) AS layoff_events,
        count(DISTINCT company) AS companies
    FROM $reported
    GROUP BY ALL
)
ORDER BY rank
