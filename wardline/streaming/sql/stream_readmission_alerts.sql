SELECT
    visit_id, patient_id, hospital_id, admission_date,
    lag(visit_id) OVER (PARTITION BY patient_id ORDER BY place) AS previous_visit_id,
    previous_discharge, gap AS days_since_last_visit
FROM visits
WHERE patient_id IS NOT NULL
QUALIFY flag = 1 AND visit_id IS NOT NULL
