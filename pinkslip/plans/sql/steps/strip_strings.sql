SELECT * REPLACE (
    trim(company, $white_space) AS company,
    trim(industry, $white_space) AS industry,
    trim(country, $white_space) AS country,
    trim(stage, $white_space) AS stage,
    trim(date, $white_space) AS date,
    trim(hq_city, $white_space) AS hq_city,
    trim(source_url, $white_space) AS source_url
)
FROM layoffs_raw
