SELECT * EXCLUDE (source, landed_at, file_id, line_no) FROM visit_rows WHERE source = 'csv'
