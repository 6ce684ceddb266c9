WITH stays AS (
    SELECT
        *,
        if(discharge_date >= admission_date, discharge_date, admission_date) AS ends,
        if(admission_date - max(ends) OVER (
            PARTITION BY patient_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) <= 30, 0, 1) AS opens
    FROM visits WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY patient_id ORDER BY place)::INT AS episode_no FROM stays
)
SELECT
    patient_id, episode_no,
    min(admission_date) AS start_date,
    max(ends) AS end_date,
    count(*) AS visits,
    count(DISTINCT hospital_id) AS hospitals,
    sum(cost)::DECIMAL(28, 2) AS total_cost
FROM numbered
GROUP BY ALL
