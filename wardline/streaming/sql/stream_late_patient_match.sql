SELECT DISTINCT
    v.file_id AS visit_file_id,
    v.line_no AS visit_line_no,
    p.file_id AS patient_file_id,
    p.line_no AS patient_line_no,
    visit_id,
    patient_id,
    v.landed_at AS visit_landed_at,
    p.landed_at AS patient_landed_at,
    p.city AS patient_city
FROM visit_raw AS v JOIN patient_raw AS p USING (patient_id)
WHERE p.landed_at > v.landed_at AND p.landed_at <= v.landed_at + INTERVAL 720 HOURS
