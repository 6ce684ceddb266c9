SELECT
    visit_id, patient_id, admission_date,
    count(*) OVER look_back AS prior_visits,
    coalesce(sum(flag) OVER look_back, 0)::BIGINT AS prior_readmissions,
    coalesce(sum(cost) OVER look_back, 0)::DECIMAL(28, 2) AS prior_cost
FROM visits
WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL
WINDOW look_back AS (
    PARTITION BY patient_id ORDER BY admission_date
    RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
