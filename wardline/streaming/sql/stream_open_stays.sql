SELECT
    visit_id, patient_id, hospital_id, diagnosis_code,
    as_date AS admission_date, landed_at AS last_landed_at
FROM visit_raw LEFT JOIN readings ON text = admission_date
WHERE visit_id IS NOT NULL
QUALIFY as_date IS NOT NULL AND discharge_date IS NULL AND 1 = row_number() OVER (
    PARTITION BY visit_id ORDER BY landed_at DESC, file_id DESC, line_no DESC
)
