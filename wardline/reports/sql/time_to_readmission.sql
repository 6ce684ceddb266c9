WITH followed AS (
    SELECT
        *,
        lead(admission_date) OVER (PARTITION BY patient_id ORDER BY place) AS back,
        max(admission_date) OVER () AS observed_until
    FROM visits
),
durations AS (
    SELECT
        diagnosis_category,
        greatest(coalesce(back, observed_until) - discharge_date, 0)::INT AS days_after_discharge,
        sum(count(*)) OVER (
            PARTITION BY diagnosis_category ORDER BY days_after_discharge DESC
        )::BIGINT AS at_risk,
        count(back) AS returned
    FROM followed
    WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND discharge_date <= observed_until
    GROUP BY diagnosis_category, days_after_discharge
)
SELECT *, product(1 - returned / at_risk) OVER (
    PARTITION BY diagnosis_category ORDER BY days_after_discharge
) AS survival
FROM durations
WHERE returned > 0
