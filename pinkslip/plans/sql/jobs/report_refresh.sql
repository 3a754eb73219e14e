WITH layoffs_raw AS MATERIALIZED $delivered_events,
slicer_states (state_id, picked_industries, picked_years, picked_countries) AS (
    SELECT 0, []::TEXT[], []::INT[], []::TEXT[]
),
latest_year AS (
    SELECT max(peak_year_total) AS peak_year_total, last(yoy_change_label ORDER BY year) AS yoy_change_label
    FROM $yearly_kpis
)
SELECT
    total_layoffs, total_events, total_companies, total_countries, avg_layoffs_per_event, avg_pct_laid_off,
    peak_year_layoffs, ai_industry_layoffs, us_layoffs, us_share, us_share_label,
    top_company_layoffs, top_company_name, peak_year_total, yoy_change_label, rolling_peak, rolling_peak_label,
    hardware_avg_per_event, ai_total_layoffs, hardware_vs_ai_ratio, total_layoffs_k, total_layoffs_formatted
FROM $headline_kpis, $focus_kpis, $top_company_kpis, latest_year, $rolling_peak_kpis, $industry_kpis
