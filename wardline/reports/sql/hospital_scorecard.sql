SELECT
    hospital_id, hospital_name,
    count(*) AS total_visits,
    sum(flag)::BIGINT AS total_readmissions,
    (2000 * total_readmissions + total_visits) // (2 * total_visits) / 1000 AS readmission_rate,
    sum(cost)::DECIMAL(28, 2) AS total_cost,
    avg(cost) AS avg_cost,
    rank() OVER (ORDER BY readmission_rate DESC)::INT AS rate_rank
FROM visits
GROUP BY hospital_id, hospital_name
