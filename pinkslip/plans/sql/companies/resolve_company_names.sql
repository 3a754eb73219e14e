WITH RECURSIVE spellings AS (
    SELECT
        company,
        count(*) AS spelling_rows,
        translate(regexp_replace(company, '[[:punct:]]', '', 'g'), $capitals || $white_space, lower($capitals))
            AS key
    FROM layoffs_raw
    WHERE company IS NOT NULL
    GROUP BY company
),
-- Two keys are at most one edit apart if they agree before and after a gap of no or one character.
gaps AS (
    SELECT DISTINCT key, left(key, place) AS head, substr(key, place + 1 + width) AS tail
    FROM spellings, unnest(range(length(key) + 1)) AS places (place), (VALUES (0), (1)) AS widths (width)
    WHERE length(key) >= 8
),
links AS MATERIALIZED (
    SELECT DISTINCT one.key, other.key AS neighbour FROM gaps AS one JOIN gaps AS other USING (head, tail)
),
reachable (key, reached) AS (
    SELECT key, neighbour FROM links
    UNION
    SELECT reachable.key, links.neighbour FROM reachable JOIN links ON reached = links.key
),
grouped AS (
    SELECT company, spelling_rows, if(key = '', ['alone', company], ['key', coalesce(first_key, key)]) AS grp
    FROM spellings LEFT JOIN (SELECT key, min(reached) AS first_key FROM reachable GROUP BY key) USING (key)
)
SELECT
    company,
    spelling_rows,
    first(company) OVER (PARTITION BY grp ORDER BY spelling_rows DESC, company) AS canonical_company,
    count(*) OVER (PARTITION BY grp) AS group_spellings,
    (sum(spelling_rows) OVER (PARTITION BY grp))::BIGINT AS group_rows
FROM grouped
