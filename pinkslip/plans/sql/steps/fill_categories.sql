SELECT * REPLACE (
    coalesce(industry, 'Unknown') AS industry,
    coalesce(country, 'Unknown') AS country,
    coalesce(stage, 'Unknown') AS stage
)
FROM layoffs_raw
