SELECT
    visit_id, patient_id, hospital_id, admission_date,
    max(discharge_date) OVER (
        PARTITION BY patient_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest_earlier_discharge,
    (latest_earlier_discharge - admission_date)::INT AS overlap_days,
    flag AS is_readmission_30d
FROM visits
WHERE patient_id IS NOT NULL
QUALIFY overlap_days > 0
