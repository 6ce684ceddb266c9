SELECT
    visit_id, patient_id, hospital_id, diagnosis_code,
    coalesce(patient_landed_at >= cutoff, false) AS patient_repaired,
    coalesce(hospital_landed_at >= cutoff, false) AS hospital_repaired,
    coalesce(diagnosis_landed_at >= cutoff, false) AS diagnosis_repaired,
    patient_first_last_name_masked, hospital_name, diagnosis_desc
FROM (SELECT *, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS cutoff FROM visits)
WHERE landed_at < cutoff AND (patient_repaired OR hospital_repaired OR diagnosis_repaired)
