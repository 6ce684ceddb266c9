SELECT
    visit_id, v.patient_id, admission_date,
    p.landed_at AS record_landed_at,
    p.city AS city_at_admission,
    patient_city,
    p.landed_at IS NOT NULL AND p.city IS DISTINCT FROM patient_city AS moved
FROM visits AS v LEFT JOIN patient_raw AS p
    ON p.patient_id = v.patient_id AND make_timestamp(epoch_us(p.landed_at))::DATE <= admission_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY v.patient_id, v.place ORDER BY p.landed_at DESC, p.file_id DESC, p.line_no DESC
)
