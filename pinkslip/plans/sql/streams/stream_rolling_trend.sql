SELECT * FROM $mart_rolling_trend
