SELECT
    company,
    sum(total_laid_off)::BIGINT AS total_laid_off,
    count(*) AS layoff_events,
    min(date) AS first_layoff,
    max(date) AS last_layoff,
    first(industry ORDER BY in_industry DESC, industry) AS industry,
    first(country ORDER BY in_country DESC, country) AS country,
    row_number() OVER (ORDER BY sum(total_laid_off) DESC, company) AS rank,
    round_even(sum(total_laid_off) / count(*), 0)::BIGINT AS avg_per_event
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY company, industry) AS in_industry,
        count(*) OVER (PARTITION BY company, country) AS in_country
    FROM $reported
    WHERE company IS NOT NULL
)
GROUP BY company
