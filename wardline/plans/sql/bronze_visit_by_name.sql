SELECT
    v[list_position(names, 'visit_id')] AS visit_id,
    v[list_position(names, 'patient_id')] AS patient_id,
    v[list_position(names, 'hospital_id')] AS hospital_id,
    v[list_position(names, 'admission_date')] AS admission_date,
    v[list_position(names, 'discharge_date')] AS discharge_date,
    v[list_position(names, 'diagnosis_code')] AS diagnosis_code,
    v[list_position(names, 'cost')] AS cost
FROM (
    SELECT folder, v, [lower(trim(name, ' "')) FOR name IN string_split(header, ',')] AS names
    FROM data_lines WHERE folder = 'visit'
) JOIN expected_headers USING (folder)
WHERE list_has_all(names, string_split(header, ','))
