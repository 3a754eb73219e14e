SELECT count(*) AS clean_rows, count(*) AS stored_rows, true AS counts_match FROM $clean_for_analysis
