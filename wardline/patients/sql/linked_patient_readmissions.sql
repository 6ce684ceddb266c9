SELECT
    hospital_id,
    count(*) AS total_visits,
    sum(flag)::BIGINT AS readmissions_by_id,
    count(*) FILTER (person_gap <= 30) AS readmissions_by_person,
    readmissions_by_person - readmissions_by_id AS hidden_readmissions
FROM (
    SELECT *, admission_date - lag(discharge_date) OVER (
        PARTITION BY coalesce(person_id, patient_id)
        ORDER BY
            admission_date NULLS FIRST, visit_id NULLS FIRST, discharge_date NULLS FIRST,
            hospital_id NULLS FIRST, diagnosis_code NULLS FIRST, cost NULLS FIRST
    ) AS person_gap
    FROM visits LEFT JOIN persons USING (patient_id)
)
GROUP BY hospital_id
