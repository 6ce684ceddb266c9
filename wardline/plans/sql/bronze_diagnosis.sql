SELECT * EXCLUDE (source, landed_at, file_id, line_no) FROM diagnosis_rows WHERE source = 'csv'
