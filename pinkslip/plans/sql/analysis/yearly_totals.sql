SELECT printf('%04d', year) AS year, total_laid_off AS total_layoffs, layoff_events AS total_events
FROM $yearly_change
ORDER BY year
