SELECT * EXCLUDE (source, landed_at, file_id, line_no) FROM patient_rows WHERE source = 'csv'
