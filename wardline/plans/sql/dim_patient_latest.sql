SELECT
    patient_id, first_name, last_name, gender, as_date AS dob, city,
    sha256(concat_ws('|', first_name, last_name)) AS patient_first_last_name_masked
FROM patient_raw LEFT JOIN readings ON text = dob
QUALIFY patient_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY patient_id ORDER BY landed_at DESC, file_id DESC, line_no DESC
)
