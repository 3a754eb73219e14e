SELECT
    state_id,
    sum(total_laid_off) FILTER (visible)::BIGINT AS total_layoffs,
    count(*) FILTER (visible) AS total_events,
    count(DISTINCT [company]) FILTER (visible) AS total_companies,
    coalesce(avg(total_laid_off) FILTER (visible), 0) AS avg_layoffs_per_event
FROM $state_matches
GROUP BY state_id
