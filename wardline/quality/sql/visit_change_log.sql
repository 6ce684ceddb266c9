SELECT
    visit_id, file_id, line_no, landed_at, field,
    lag(new_value) OVER sendings AS old_value,
    new_value
FROM visit_raw UNPIVOT INCLUDE NULLS (new_value FOR field IN (
    patient_id, hospital_id, admission_date, discharge_date, diagnosis_code, cost
))
WHERE visit_id IS NOT NULL
WINDOW sendings AS (PARTITION BY visit_id, field ORDER BY landed_at, file_id, line_no)
QUALIFY lag(file_id) OVER sendings IS NOT NULL AND old_value IS DISTINCT FROM new_value
