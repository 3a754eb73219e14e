SELECT
    max(avg_per_event) FILTER (industry = 'Hardware') AS hardware_avg_per_event,
    max(total_laid_off) FILTER (industry = 'AI') AS ai_total_layoffs,
    if(ai_total_layoffs <> 0, hardware_avg_per_event / ai_total_layoffs, 0) AS hardware_vs_ai_ratio
FROM $mart_industry_summary
