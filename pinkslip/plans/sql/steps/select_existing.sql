SELECT * EXCLUDE (funds_raised, hq_city, source_url) FROM layoffs_raw
