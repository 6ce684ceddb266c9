WITH sendings AS (
    SELECT *, landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' AS was_stored FROM visit_raw
)
SELECT
    visit_id, patient_id, hospital_id, admission_date, discharge_date, diagnosis_code, cost,
    CASE
        WHEN was_stored THEN 'kept'
        WHEN visit_id IN (SELECT visit_id FROM sendings WHERE was_stored) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM sendings
QUALIFY visit_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY visit_id ORDER BY landed_at DESC, file_id DESC, line_no DESC
)
