SELECT industry, layoff_events, avg_per_event, total_laid_off FROM $mart_industry_summary
