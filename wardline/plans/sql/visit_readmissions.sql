SELECT
    visit_id, patient_id, hospital_id, admission_date, discharge_date, diagnosis_code, cost,
    previous_discharge, gap AS days_since_last_visit, flag AS is_readmission_30d
FROM visits
