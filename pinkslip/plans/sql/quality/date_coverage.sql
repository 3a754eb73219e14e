SELECT min(date) AS earliest, max(date) AS latest, date_sub('day', earliest, latest) AS span_days
FROM $clean_for_analysis
