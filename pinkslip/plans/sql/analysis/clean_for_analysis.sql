SELECT * REPLACE (
    trim(company, $white_space) AS company,
    trim(coalesce(industry, 'Unknown'), $white_space) AS industry,
    trim(coalesce(country, 'Unknown'), $white_space) AS country,
    trim(coalesce(stage, 'Unknown'), $white_space) AS stage,
    $parsed_date AS date,
    coalesce(funds_raised, 0) AS funds_raised,
    trim(hq_city, $white_space) AS hq_city,
    trim(source_url, $white_space) AS source_url
)
FROM (SELECT DISTINCT * FROM layoffs_raw)
WHERE coalesce(total_laid_off, percentage_laid_off) IS NOT NULL
