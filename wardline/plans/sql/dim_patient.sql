SELECT patient_id, first_name, last_name, gender, dob, city, patient_first_last_name_masked
FROM patients
