SELECT * FROM $mart_country_summary
