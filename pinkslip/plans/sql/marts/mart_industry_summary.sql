SELECT
    *,
    round_even(total_laid_off / layoff_events, 0)::BIGINT AS avg_per_event,
    row_number() OVER (ORDER BY total_laid_off DESC, industry) AS rank
FROM (
    SELECT
        industry, sum(total_laid_off)::BIGINT AS total_laid_off, count(*) AS layoff_events,
        count(DISTINCT company) AS companies,
        round_even($mean_share_in_ten_thousandths, 0) / 10000 AS avg_pct_laid_off
    FROM $reported
    GROUP BY ALL
)
ORDER BY rank
