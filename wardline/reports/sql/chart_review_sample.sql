SELECT
    hospital_id,
    row_number() OVER (hospital ORDER BY sha256('review|' || visit_id))::INT AS draw_no,
    visit_id, patient_id, admission_date, gap AS days_since_last_visit,
    greatest(count(*) OVER hospital / 20, 1) AS weight
FROM visits
WHERE flag = 1 AND visit_id IS NOT NULL AND hospital_id IS NOT NULL
WINDOW hospital AS (PARTITION BY hospital_id)
QUALIFY draw_no <= 20
