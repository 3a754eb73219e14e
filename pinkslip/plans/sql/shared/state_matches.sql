-- Each reported event under each slicer state, with which of the state's three lists it passes.
SELECT
    *,
    coalesce(len(picked_industries), 0) = 0 OR list_contains(picked_industries, industry) AS in_industry,
    coalesce(len(picked_years), 0) = 0 OR list_contains(picked_years, year) AS in_year,
    coalesce(len(picked_countries), 0) = 0 OR list_contains(picked_countries, country) AS in_country,
    total_laid_off IS NOT NULL AND in_industry AND in_year AND in_country AS visible
FROM slicer_states LEFT JOIN $reported ON true
