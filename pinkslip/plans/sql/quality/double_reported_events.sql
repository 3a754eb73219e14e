SELECT *, total_laid_off * (reports - 1) AS overcount
FROM (
    SELECT
        lower(trim(company, $white_space)) AS company_key,
        $parsed_date::DATE AS event_day,
        total_laid_off,
        count(*) AS reports,
        count(DISTINCT source_url) AS sources
    FROM (SELECT DISTINCT * FROM layoffs_raw)
    GROUP BY ALL
)
WHERE reports > 1 AND company_key <> '' AND event_day IS NOT NULL AND total_laid_off IS NOT NULL
