SELECT
    hospital_id, diagnosis_desc,
    count(*) AS stays,
    sum(days)::BIGINT AS bed_days,
    avg(days) AS avg_days,
    list(days ORDER BY days)[ceil(count(*) / 2)::INT] AS median_days,
    list(days ORDER BY days)[ceil(9 * count(*) / 10)::INT] AS p90_days,
    max(days) AS max_days
FROM (SELECT *, (discharge_date - admission_date)::INT AS days FROM visits)
WHERE days >= 0
GROUP BY hospital_id, diagnosis_desc
