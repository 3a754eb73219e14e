SELECT * FROM $clean_for_analysis
