WITH cells AS (
    SELECT 'patient' AS dimension, patient_id AS key_value, field, text, landed_at, file_id, line_no
    FROM patient_raw
    UNPIVOT INCLUDE NULLS (text FOR field IN (first_name, last_name, gender, dob, city))
    UNION ALL
    SELECT 'hospital', hospital_id, field, text, landed_at, file_id, line_no
    FROM hospital_raw UNPIVOT INCLUDE NULLS (text FOR field IN (hospital_name, city, bed_count))
    UNION ALL
    SELECT 'diagnosis', diagnosis_code, field, text, landed_at, file_id, line_no
    FROM diagnosis_raw UNPIVOT INCLUDE NULLS (text FOR field IN (diagnosis_desc))
)
SELECT
    dimension, key_value, field,
    first(text ORDER BY landed_at, file_id, line_no) AS kept_value,
    last(text ORDER BY landed_at, file_id, line_no) AS latest_value
FROM cells
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING kept_value IS DISTINCT FROM latest_value
