SELECT
    state_id, company, sum(total_laid_off)::BIGINT AS total_laid_off, count(*) AS layoff_events,
    row_number() OVER (PARTITION BY state_id ORDER BY sum(total_laid_off) DESC, company) AS rank
FROM $state_matches
WHERE visible AND company IS NOT NULL
GROUP BY state_id, company
QUALIFY rank <= 30
