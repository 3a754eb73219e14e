SELECT
    * EXCLUDE (visible_layoffs),
    if(visible_layoffs <> 0, us_layoffs / visible_layoffs, 0) AS us_share,
    if(visible_layoffs <> 0, round(1000 * us_layoffs / visible_layoffs), 0)::BIGINT * 0.1 || '% of global layoffs'
        AS us_share_label
FROM (
    SELECT
        state_id,
        sum(total_laid_off) FILTER (year = 2023 AND in_industry AND in_country)::BIGINT AS peak_year_layoffs,
        sum(total_laid_off) FILTER (industry = 'AI' AND in_year AND in_country)::BIGINT AS ai_industry_layoffs,
        sum(total_laid_off) FILTER (country = 'United States' AND in_industry AND in_year)::BIGINT AS us_layoffs,
        sum(total_laid_off) FILTER (visible) AS visible_layoffs
    FROM $state_matches
    GROUP BY state_id
)
