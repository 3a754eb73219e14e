SELECT record_id, file_id, reject_reason, record_text FROM $judged_records WHERE reject_reason IS NOT NULL
