WITH outcomes AS (
    SELECT
        hospital_id, diagnosis_code,
        date_trunc('week', discharge_date)::DATE AS week_start,
        coalesce(lead(flag) OVER (PARTITION BY patient_id ORDER BY place), 0) AS came_back,
        max(admission_date) OVER () AS observed_until
    FROM visits WHERE patient_id IN (FROM personal_ids)
),
cells AS (
    SELECT
        hospital_id, week_start, count(*) AS n, sum(came_back) AS back,
        sum(back) OVER (PARTITION BY diagnosis_code) / sum(n) OVER (PARTITION BY diagnosis_code)
            AS risk
    FROM outcomes
    WHERE hospital_id IS NOT NULL AND week_start + 36 <= observed_until
    GROUP BY hospital_id, week_start, diagnosis_code
),
weeks AS (
    SELECT
        hospital_id, week_start,
        sum(n)::BIGINT AS stays, sum(back)::BIGINT AS readmitted, sum(n * risk) AS expected,
        sum(floor((back * ln(1.5::DOUBLE) - n * ln(1 + 0.5 * risk)) * 1e6 + 0.5)) AS evidence
    FROM cells GROUP BY ALL
)
SELECT
    * EXCLUDE (evidence),
    list_reduce(
        [0::DOUBLE] || list(evidence) OVER (PARTITION BY hospital_id ORDER BY week_start),
        lambda so_far, step: greatest(so_far + step, 0)
    ) / 1e6 AS score,
    score >= 5 AS alarm
FROM weeks
