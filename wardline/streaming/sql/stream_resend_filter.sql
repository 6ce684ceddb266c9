SELECT DISTINCT
    visit_id, patient_id, hospital_id, admission_date, discharge_date, diagnosis_code, cost
FROM visit_raw
