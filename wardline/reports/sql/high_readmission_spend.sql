SELECT
    hospital_id, hospital_name,
    count(*) AS total_visits,
    sum(flag)::BIGINT AS total_readmissions,
    coalesce(sum(cost), 0)::DECIMAL(28, 2) AS total_cost,
    coalesce(sum(cost) FILTER (flag = 1), 0)::DECIMAL(28, 2) AS readmission_cost,
    rank() OVER (ORDER BY total_cost DESC)::INT AS spend_rank
FROM visits
WHERE diagnosis_desc IN (
    SELECT diagnosis_desc FROM visits GROUP BY ALL
    HAVING sum(flag) * (SELECT count(*) FROM visits) > count(*) * (SELECT sum(flag) FROM visits)
)
GROUP BY hospital_id, hospital_name
