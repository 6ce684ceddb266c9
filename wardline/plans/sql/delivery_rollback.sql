WITH withdrawn AS (
    SELECT file_id FROM visit_raw WHERE strftime(landed_at, '%Y-%m') = '2024-06'
),
remaining AS (
    SELECT * FROM typed_visit_rows
    WHERE source = 'raw' AND file_id NOT IN (FROM withdrawn)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY visit_id ORDER BY landed_at DESC, file_id DESC, line_no DESC
    )
)
SELECT
    v.visit_id, v.file_id AS withdrawn_file_id,
    if(r.file_id IS NULL, 'removed', 'restored') AS action, r.file_id AS restored_file_id,
    r.patient_id, r.hospital_id, r.admission_date, r.discharge_date, r.diagnosis_code, r.cost,
    h.hospital_name, d.diagnosis_desc
FROM visits AS v
LEFT JOIN remaining AS r ON r.visit_id = v.visit_id
LEFT JOIN scoped_hospitals AS h ON h.scope = 'raw' AND h.hospital_id = r.hospital_id
LEFT JOIN scoped_diagnoses AS d ON d.scope = 'raw' AND d.diagnosis_code = r.diagnosis_code
WHERE v.file_id IN (FROM withdrawn)
