SELECT
    dimension, key_value,
    count(*) AS visits,
    sum(cost)::DECIMAL(28, 2) AS total_cost,
    min(admission_date) AS first_admission
FROM (
    SELECT 'patient' AS dimension, patient_id AS key_value, *
    FROM visits WHERE patient_landed_at IS NULL
    UNION ALL
    SELECT 'hospital', hospital_id, * FROM visits WHERE hospital_landed_at IS NULL
    UNION ALL
    SELECT 'diagnosis', diagnosis_code, * FROM visits WHERE diagnosis_landed_at IS NULL
)
GROUP BY ALL
