-- Every record with the reason to reject it, if any, and the text of its cells by column.
WITH headers AS (
    SELECT
        file_id,
        list_transform(
            string_split(header_line, ','),
            lambda heading: regexp_replace(
                replace(lower(trim(heading, $white_space)), ' ', '_'), '\Afunds_raised_millions\z', 'funds_raised'
            )
        ) AS names
    FROM layoff_files
),
split AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field ^@ '"', replace(field[2:-2], '""', '"'), field)
        ) AS fields,
        list_transform(
            fields,
            lambda field: CASE WHEN field NOT IN (
                '', 'NA', 'N/A', 'n/a', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'None',
                'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            ) THEN field END
        ) AS cells
    FROM layoff_records LEFT JOIN headers USING (file_id)
)
SELECT
    record_id,
    file_id,
    record_text,
    CASE
        WHEN names IS NULL THEN 'unknown file'
        WHEN record_text = '' THEN 'empty record'
        WHEN NOT regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'broken quoting'
        WHEN len(cells) > len(names) THEN 'too many fields'
    END AS reject_reason,
    cells[list_position(names, 'company')] AS company,
    cells[list_position(names, 'industry')] AS industry,
    cells[list_position(names, 'country')] AS country,
    cells[list_position(names, 'stage')] AS stage,
    cells[list_position(names, 'date')] AS date,
    cells[list_position(names, 'hq_city')] AS hq_city,
    cells[list_position(names, 'source_url')] AS source_url,
    list_transform(
        ['total_laid_off', 'percentage_laid_off', 'funds_raised'], lambda name: cells[list_position(names, name)]
    ) AS number_texts,
    list_transform(
        number_texts,
        lambda cell: CASE
            WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE)
        END
    ) AS numbers
FROM split
