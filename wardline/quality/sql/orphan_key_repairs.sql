WITH orphans AS (
    SELECT 'patient' AS dimension, patient_id AS key_value, cost
    FROM visits WHERE patient_landed_at IS NULL
    UNION ALL SELECT 'hospital', hospital_id, cost FROM visits WHERE hospital_landed_at IS NULL
    UNION ALL SELECT 'diagnosis', diagnosis_code, cost FROM visits WHERE diagnosis_landed_at IS NULL
),
known AS (
    SELECT 'patient' AS dimension, patient_id AS known_key FROM patient_raw
    UNION SELECT 'hospital', hospital_id FROM hospital_raw
    UNION SELECT 'diagnosis', diagnosis_code FROM diagnosis_raw
)
SELECT
    o.dimension, key_value, known_key, count(*) AS visits, sum(cost)::DECIMAL(28, 2) AS total_cost
FROM orphans AS o JOIN known AS k
    ON k.dimension = o.dimension AND upper(trim(known_key, ' ')) = upper(trim(key_value, ' '))
GROUP BY o.dimension, key_value, known_key
QUALIFY 1 = row_number() OVER (
    PARTITION BY o.dimension, key_value ORDER BY known_key <> upper(trim(known_key, ' ')), known_key
)
