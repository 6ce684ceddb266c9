WITH stored(table_name, ids) AS (
    SELECT 'bronze.visit_raw', list(visit_id) FROM visit_rows WHERE source = 'csv'
    UNION ALL
    SELECT 'bronze.patient_raw', list(patient_id) FROM patient_rows WHERE source = 'csv'
    UNION ALL
    SELECT 'bronze.hospital_raw', list(hospital_id) FROM hospital_rows WHERE source = 'csv'
    UNION ALL
    SELECT 'bronze.diagnosis_raw', list(diagnosis_code) FROM diagnosis_rows WHERE source = 'csv'
    UNION ALL
    SELECT 'silver.dim_patient', list(patient_id) FROM scoped_patients WHERE scope = 'csv'
    UNION ALL
    SELECT 'silver.dim_hospital', list(hospital_id) FROM scoped_hospitals WHERE scope = 'csv'
    UNION ALL
    SELECT 'silver.dim_diagnosis', list(diagnosis_code) FROM scoped_diagnoses WHERE scope = 'csv'
    UNION ALL
    SELECT 'silver.fact_visit', list(visit_id) FROM scoped_fact WHERE scope = 'csv'
    UNION ALL
    SELECT 'gold.hospital_disease_kpi', list(hospital_id) FROM scoped_kpi WHERE scope = 'csv'
)
SELECT
    table_name,
    coalesce(len(ids), 0) AS row_count,
    coalesce(len(ids) - list_count(ids), 0) AS null_key_rows,
    coalesce(list_unique(ids), 0)::BIGINT AS distinct_keys
FROM stored
