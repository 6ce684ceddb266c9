WITH beginnings AS (
    SELECT *, [first_name, last_name, gender, dob, city] AS record
    FROM patient_raw WHERE patient_id IS NOT NULL
    QUALIFY record IS DISTINCT FROM
        lag(record) OVER (PARTITION BY patient_id ORDER BY landed_at, file_id, line_no)
)
SELECT
    patient_id,
    row_number() OVER versions::INT AS version_no,
    first_name, last_name, gender, dob, city,
    landed_at AS valid_from,
    lead(landed_at) OVER versions AS valid_to
FROM beginnings
WINDOW versions AS (PARTITION BY patient_id ORDER BY landed_at, file_id, line_no)
