SELECT
    * EXCLUDE (key),
    first(spelling) OVER (PARTITION BY column_name, key ORDER BY row_count DESC, spelling) AS usual_spelling
FROM (
    SELECT
        name AS column_name,
        value AS spelling,
        count(*) AS row_count,
        translate(regexp_replace(value, '[[:punct:]]', '', 'g'), $capitals || $white_space, lower($capitals)) AS key
    FROM (UNPIVOT layoffs_raw ON industry, country, stage)
    GROUP BY name, value
)
WHERE key <> ''
QUALIFY spelling <> usual_spelling
