SELECT
    diagnosis_code, hospital_id, patient_id, visit_id, admission_date, discharge_date, cost,
    first_name, last_name, gender, dob, patient_city, patient_first_last_name_masked,
    hospital_name, hospital_city, bed_count, diagnosis_desc
FROM visits
