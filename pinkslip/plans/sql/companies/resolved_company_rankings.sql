SELECT
    canonical_company AS company,
    sum(total_laid_off)::BIGINT AS total_laid_off,
    count(*) AS layoff_events,
    count(DISTINCT events.company) AS spellings,
    row_number() OVER (ORDER BY sum(total_laid_off) DESC, canonical_company) AS rank
FROM $reported AS events JOIN $resolve_company_names USING (company)
GROUP BY canonical_company
QUALIFY rank <= 30
ORDER BY rank
