SELECT
    year,
    max(total_laid_off) FILTER (year = 2023) OVER () AS peak_year_total,
    ['-', '', '+'][sign(yoy_pct_change) + 2] || round(abs(yoy_pct_change)::DECIMAL(30, 2), 1) || '% vs prior year'
        AS yoy_change_label
FROM $mart_yearly_trend
