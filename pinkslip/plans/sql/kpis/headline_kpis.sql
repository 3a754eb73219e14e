SELECT
    sum(total_laid_off)::BIGINT AS total_layoffs,
    count(*) AS total_events,
    count(DISTINCT [company]) AS total_companies,
    count(DISTINCT country) AS total_countries,
    coalesce(avg(total_laid_off), 0) AS avg_layoffs_per_event,
    avg(percentage_laid_off) AS avg_pct_laid_off,
    round(total_layoffs * 0.001, 1) || 'K' AS total_layoffs_k,
    format('{:,}', total_layoffs) AS total_layoffs_formatted
FROM $reported
