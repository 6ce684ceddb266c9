WITH cells AS (
    SELECT 'visit' AS folder, column_name, text
    FROM visit_raw UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        visit_id, patient_id, hospital_id, admission_date, discharge_date, diagnosis_code, cost
    ))
    UNION ALL
    SELECT 'patient', column_name, text
    FROM patient_raw UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        patient_id, first_name, last_name, gender, dob, city
    ))
    UNION ALL
    SELECT 'hospital', column_name, text
    FROM hospital_raw UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        hospital_id, hospital_name, city, bed_count
    ))
    UNION ALL
    SELECT 'diagnosis', column_name, text
    FROM diagnosis_raw UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        diagnosis_code, diagnosis_desc
    ))
)
SELECT
    folder || '_raw' AS table_name, column_name,
    count(cells.folder) AS row_count,
    count(cells.folder) - count(text) AS null_values,
    count(DISTINCT text) AS distinct_values,
    count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_values,
    count(text) FILTER (CASE
        WHEN column_name IN ('admission_date', 'discharge_date', 'dob') THEN as_date IS NULL
        WHEN column_name = 'cost' THEN as_amount IS NULL
        WHEN column_name = 'bed_count' THEN as_integer IS NULL
    END) AS unreadable_values,
    max(length(text))::INT AS max_length
FROM (SELECT folder, unnest(string_split(header, ',')) AS column_name FROM expected_headers)
LEFT JOIN cells USING (folder, column_name)
LEFT JOIN readings USING (text)
GROUP BY ALL
