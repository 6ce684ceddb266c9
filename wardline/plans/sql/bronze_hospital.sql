SELECT * EXCLUDE (source, landed_at, file_id, line_no) FROM hospital_rows WHERE source = 'csv'
