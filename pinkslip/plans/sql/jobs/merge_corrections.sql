SELECT report_id, * EXCLUDE (report_id, retracted)
FROM layoff_feed
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT retracted
