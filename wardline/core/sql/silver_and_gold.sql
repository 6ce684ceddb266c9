-- Silver and gold, once for each `scope` of input: the raw tables ('raw'), their rows landed before
-- the cut-off ('early'), the archived files ('csv'), and the raw tables followed by those ('both').
scopes(scope, source, landed_before) AS (
    VALUES
        ('raw', 'raw', TIMESTAMPTZ 'infinity'),
        ('early', 'raw', TIMESTAMPTZ '2024-07-01 00:00:00+00'),
        ('csv', 'csv', TIMESTAMPTZ 'infinity'),
        ('both', 'raw', TIMESTAMPTZ 'infinity'),
        ('both', 'csv', TIMESTAMPTZ 'infinity')
),
scoped_patients AS (
    SELECT
        scope, p.* REPLACE (as_date AS dob),
        sha256(concat_ws('|', first_name, last_name)) AS patient_first_last_name_masked
    FROM patient_rows AS p JOIN scopes USING (source) LEFT JOIN readings ON text = dob
    WHERE landed_at < landed_before
    QUALIFY 1 = row_number() OVER (
        PARTITION BY scope, patient_id ORDER BY source = 'csv', landed_at, file_id, line_no
    )
),
scoped_hospitals AS (
    SELECT scope, h.* REPLACE (as_integer AS bed_count)
    FROM hospital_rows AS h JOIN scopes USING (source) LEFT JOIN readings ON text = bed_count
    WHERE landed_at < landed_before
    QUALIFY 1 = row_number() OVER (
        PARTITION BY scope, hospital_id ORDER BY source = 'csv', landed_at, file_id, line_no
    )
),
scoped_diagnoses AS (
    SELECT scope, d.*
    FROM diagnosis_rows AS d JOIN scopes USING (source)
    WHERE landed_at < landed_before
    QUALIFY 1 = row_number() OVER (
        PARTITION BY scope, diagnosis_code ORDER BY source = 'csv', landed_at, file_id, line_no
    )
),
typed_visit_rows AS (
    SELECT v.* REPLACE (
        a.as_date AS admission_date, d.as_date AS discharge_date, c.as_amount AS cost
    )
    FROM visit_rows AS v
    LEFT JOIN readings AS a ON a.text = v.admission_date
    LEFT JOIN readings AS d ON d.text = v.discharge_date
    LEFT JOIN readings AS c ON c.text = v.cost
),
scoped_sendings AS (
    SELECT scope, v.*, visit_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY scope, visit_id
        ORDER BY source = 'csv' DESC, landed_at DESC, file_id DESC, line_no DESC
    ) AS is_current
    FROM typed_visit_rows AS v JOIN scopes USING (source)
    WHERE landed_at < landed_before
),
scoped_fact AS (
    SELECT
        v.*, first_name, last_name, gender, dob, p.city AS patient_city,
        patient_first_last_name_masked, hospital_name, h.city AS hospital_city, bed_count,
        diagnosis_desc, p.landed_at AS patient_landed_at, h.landed_at AS hospital_landed_at,
        d.landed_at AS diagnosis_landed_at
    FROM (
        -- A raw visit that the files do not send again keeps what the first run knew.
        SELECT *, if(scope = 'both' AND source = 'raw', 'raw', scope) AS known
        FROM scoped_sendings WHERE is_current
    ) AS v
    LEFT JOIN scoped_patients AS p ON p.scope = v.known AND p.patient_id = v.patient_id
    LEFT JOIN scoped_hospitals AS h ON h.scope = v.known AND h.hospital_id = v.hospital_id
    LEFT JOIN scoped_diagnoses AS d ON d.scope = v.known AND d.diagnosis_code = v.diagnosis_code
),
scoped_places AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY scope, patient_id
        ORDER BY
            admission_date NULLS FIRST, visit_id NULLS FIRST, discharge_date NULLS FIRST,
            hospital_id NULLS FIRST, diagnosis_code NULLS FIRST, cost NULLS FIRST, source = 'csv'
    ) AS place
    FROM scoped_fact
),
scoped_visits AS (
    SELECT
        *,
        lag(discharge_date) OVER (PARTITION BY scope, patient_id ORDER BY place)
            AS previous_discharge,
        (admission_date - previous_discharge)::INT AS gap,
        if(gap <= 30, 1, 0) AS flag
    FROM scoped_places
),
scoped_kpi AS (
    SELECT
        scope, hospital_id, hospital_name, diagnosis_desc,
        count(*) AS total_visits,
        sum(flag)::BIGINT AS total_readmissions,
        (2000 * total_readmissions + total_visits) // (2 * total_visits) / 1000 AS readmission_rate,
        sum(cost)::DECIMAL(28, 2) AS total_cost,
        avg(cost) AS avg_cost
    FROM scoped_visits
    GROUP BY scope, hospital_id, hospital_name, diagnosis_desc
),

-- Most jobs need only the raw scope.
patients AS (SELECT * FROM scoped_patients WHERE scope = 'raw'),
kpi AS (SELECT * EXCLUDE (scope) FROM scoped_kpi WHERE scope = 'raw'),
visits AS (
    SELECT
        *,
        CASE WHEN dob <= admission_date THEN (
            year(admission_date) - year(dob)
            - if(strftime(admission_date, '%m-%d') < strftime(dob, '%m-%d'), 1, 0)
        )::INT // 10 * 10 END AS age_band
    FROM scoped_visits LEFT JOIN diagnosis_categories USING (diagnosis_desc)
    WHERE scope = 'raw'
),
personal_ids AS (
    SELECT patient_id
    FROM (SELECT patient_id, count(*) AS yearly FROM visits GROUP BY 1, year(admission_date))
    WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING max(yearly) <= 150
),
registrations AS (
    SELECT
        patient_id, dob, nullif(lower(trim(COLUMNS(['first_name', 'last_name', 'city']), ' ')), '')
    FROM patients WHERE patient_id IS NOT NULL
),
matching_registrations AS MATERIALIZED (
    SELECT a.patient_id AS one, b.patient_id AS other
    FROM registrations AS a JOIN registrations AS b USING (dob)
    WHERE if(a.first_name = b.first_name, 1, 0) + if(a.last_name = b.last_name, 1, 0)
        + if(a.city = b.city, 1, 0) >= 2
),
reachable(patient_id, linked_id) AS (
    SELECT patient_id, patient_id FROM registrations
    UNION
    SELECT patient_id, other FROM reachable JOIN matching_registrations ON one = linked_id
),
persons AS (
    SELECT patient_id, min(linked_id) AS person_id, count(*) AS linked_ids
    FROM reachable GROUP BY patient_id
)
