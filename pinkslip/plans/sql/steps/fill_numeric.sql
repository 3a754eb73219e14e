SELECT * REPLACE (coalesce(funds_raised, 0) AS funds_raised) FROM layoffs_raw
