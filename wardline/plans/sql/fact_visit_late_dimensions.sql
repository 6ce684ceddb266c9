SELECT
    diagnosis_code, hospital_id, patient_id, visit_id, admission_date, discharge_date, cost,
    if(patient_landed_at < loaded_at, COLUMNS([
        'first_name', 'last_name', 'gender', 'dob', 'patient_city', 'patient_first_last_name_masked'
    ]), NULL),
    if(hospital_landed_at < loaded_at, COLUMNS([
        'hospital_name', 'hospital_city', 'bed_count'
    ]), NULL),
    if(diagnosis_landed_at < loaded_at, diagnosis_desc, NULL) AS diagnosis_desc
FROM (
    SELECT
        *,
        TIMESTAMPTZ '2024-07-01 00:00:00+00' AS cutoff,
        if(landed_at < cutoff, cutoff, 'infinity') AS loaded_at
    FROM visits
)
