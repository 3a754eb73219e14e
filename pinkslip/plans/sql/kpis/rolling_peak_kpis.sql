SELECT
    max(rolling_3m) AS rolling_peak,
    format('{:,}', rolling_peak) || ' layoffs — Jan 2023 peak' AS rolling_peak_label
FROM $mart_rolling_trend
