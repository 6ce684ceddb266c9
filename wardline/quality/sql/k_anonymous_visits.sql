WITH first_try AS (
    SELECT
        *, year(dob)::INT AS born, (born // 10 * 10)::INT AS decade,
        count(DISTINCT person) OVER (PARTITION BY gender, born, patient_city) >= 5 AS in_full
    FROM (
        SELECT *, coalesce(person_id, patient_id) AS person
        FROM visits LEFT JOIN persons USING (patient_id)
    )
),
second_try AS (
    SELECT
        *,
        in_full OR 5 <= count(DISTINCT person)
            OVER (PARTITION BY in_full, gender, decade, patient_city) AS with_city
    FROM first_try
),
third_try AS (
    SELECT
        *,
        with_city OR 5 <= count(DISTINCT person)
            OVER (PARTITION BY with_city, gender, decade) AS at_all
    FROM second_try
)
SELECT
    hospital_id, diagnosis_desc,
    date_trunc('month', admission_date)::DATE AS admission_month,
    (discharge_date - admission_date)::INT AS stay_days,
    cost,
    flag AS is_readmission_30d,
    CASE WHEN in_full THEN 'full' WHEN with_city THEN 'decade' WHEN at_all THEN 'no_city'
        ELSE 'none' END AS detail,
    if(at_all, gender, NULL) AS gender,
    if(at_all, decade, NULL) AS birth_decade,
    if(in_full, born, NULL) AS birth_year,
    if(with_city, patient_city, NULL) AS patient_city
FROM third_try
