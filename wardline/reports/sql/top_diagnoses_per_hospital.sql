SELECT
    hospital_id,
    row_number() OVER (
        PARTITION BY hospital_id
        ORDER BY total_readmissions DESC, readmission_rate DESC, diagnosis_desc
    )::INT AS place,
    hospital_name, diagnosis_desc, total_visits, total_readmissions, readmission_rate
FROM kpi
WHERE diagnosis_desc IS NOT NULL AND total_readmissions > 0
QUALIFY place <= 3
