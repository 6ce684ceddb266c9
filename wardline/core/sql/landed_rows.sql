-- Bronze: the archived CSV files split into rows, and every text read as a typed value.
-- `source` tells the raw tables ('raw') from the rows of the archived files ('csv').
expected_headers(folder, header) AS (
    VALUES
        ('visit',
         'visit_id,patient_id,hospital_id,admission_date,discharge_date,diagnosis_code,cost'),
        ('patient', 'patient_id,first_name,last_name,gender,dob,city'),
        ('hospital', 'hospital_id,hospital_name,city,bed_count'),
        ('diagnosis', 'diagnosis_code,diagnosis_desc')
),
all_lines AS (
    SELECT 'visit' AS folder, * FROM visit_csv
    UNION ALL BY NAME SELECT 'patient' AS folder, * FROM patient_csv
    UNION ALL BY NAME SELECT 'hospital' AS folder, * FROM hospital_csv
    UNION ALL BY NAME SELECT 'diagnosis' AS folder, * FROM diagnosis_csv
),
first_lines AS (
    SELECT folder, file_id, landed_at, line_text AS header FROM all_lines WHERE line_no = 1
),
data_lines AS (
    SELECT
        folder, file_id, line_no, f.landed_at, header, line_text,
        NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') AS stray,
        [
            nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS v
    FROM all_lines JOIN first_lines AS f USING (folder, file_id)
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
),
loaded_lines AS (
    SELECT * FROM data_lines JOIN expected_headers USING (folder, header)
),
visit_rows AS (
    SELECT 'raw' AS source, landed_at, file_id, line_no,
        visit_id, patient_id, hospital_id, admission_date, discharge_date, diagnosis_code, cost
    FROM visit_raw
    UNION ALL
    SELECT 'csv', landed_at, file_id, line_no, v[1], v[2], v[3], v[4], v[5], v[6], v[7]
    FROM loaded_lines WHERE folder = 'visit'
),
patient_rows AS (
    SELECT 'raw' AS source, landed_at, file_id, line_no,
        patient_id, first_name, last_name, gender, dob, city
    FROM patient_raw
    UNION ALL
    SELECT 'csv', landed_at, file_id, line_no, v[1], v[2], v[3], v[4], v[5], v[6]
    FROM loaded_lines WHERE folder = 'patient'
),
hospital_rows AS (
    SELECT 'raw' AS source, landed_at, file_id, line_no, hospital_id, hospital_name, city, bed_count
    FROM hospital_raw
    UNION ALL
    SELECT 'csv', landed_at, file_id, line_no, v[1], v[2], v[3], v[4]
    FROM loaded_lines WHERE folder = 'hospital'
),
diagnosis_rows AS (
    SELECT 'raw' AS source, landed_at, file_id, line_no, diagnosis_code, diagnosis_desc
    FROM diagnosis_raw
    UNION ALL
    SELECT 'csv', landed_at, file_id, line_no, v[1], v[2]
    FROM loaded_lines WHERE folder = 'diagnosis'
),
texts AS (
    SELECT unnest([admission_date, discharge_date, cost]) AS text FROM visit_rows
    UNION SELECT dob FROM patient_rows
    UNION SELECT bed_count FROM hospital_rows
),
readings AS (
    SELECT
        text,
        regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare,
        CASE WHEN regexp_full_match(bare, '(?s)\d{4}(-\d\d?(-\d\d?([ T].*)?)?)?')
            AND bare NOT LIKE '0000%'
            THEN try_cast(regexp_extract(bare || '-1-1', '^\d+-\d+-\d+') AS DATE) END AS as_date,
        CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(bare AS DECIMAL(18, 2)) END AS as_amount,
        CASE WHEN regexp_full_match(bare, '[+-]?\d+') THEN try_cast(bare AS INT) END AS as_integer
    FROM texts
)
