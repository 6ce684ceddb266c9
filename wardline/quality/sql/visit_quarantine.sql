SELECT DISTINCT
    file_id, line_no,
    visit_id, patient_id, hospital_id, admission_date, discharge_date, diagnosis_code, cost,
    concat_ws(
        ',',
        if(visit_id IS NULL, 'no_visit_id', NULL),
        if(patient_id IS NULL, 'no_patient_id', NULL),
        if(admission_date IS NOT NULL AND a.as_date IS NULL, 'bad_admission_date', NULL),
        if(discharge_date IS NOT NULL AND d.as_date IS NULL, 'bad_discharge_date', NULL),
        if(cost IS NOT NULL AND c.as_amount IS NULL, 'bad_cost', NULL),
        if(d.as_date < a.as_date, 'discharge_before_admission', NULL)
    ) AS reasons
FROM visit_raw
LEFT JOIN readings AS a ON a.text = admission_date
LEFT JOIN readings AS d ON d.text = discharge_date
LEFT JOIN readings AS c ON c.text = cost
WHERE reasons <> ''
