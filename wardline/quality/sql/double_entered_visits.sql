SELECT
    patient_id, hospital_id, admission_date, discharge_date, diagnosis_code,
    count(*) AS visits,
    min(visit_id) AS first_visit_id,
    max(visit_id) AS last_visit_id,
    sum(cost)::DECIMAL(28, 2) AS total_cost
FROM visits
WHERE patient_id IS NOT NULL AND hospital_id IS NOT NULL AND admission_date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
