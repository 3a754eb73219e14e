WITH counts AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM layoffs_raw) ON COLUMNS(*)),
layout AS (
    SELECT [
        'company', 'industry', 'country', 'stage', 'date',
        'total_laid_off', 'percentage_laid_off', 'funds_raised', 'hq_city', 'source_url'
    ] AS names
)
SELECT
    (list_position(names, name) - 1)::INT AS position,
    name AS column_name,
    if(name IN ('total_laid_off', 'percentage_laid_off', 'funds_raised'), 'double', 'string') AS data_type,
    value AS non_null,
    (SELECT count(*) FROM layoffs_raw) AS row_count,
    len(names)::INT AS column_count
FROM counts, layout
