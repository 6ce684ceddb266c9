SELECT
    patient_id,
    count(*) AS total_visits,
    sum(flag)::BIGINT AS total_readmissions,
    coalesce(sum(cost), 0)::DECIMAL(28, 2) AS total_cost,
    rank() OVER (ORDER BY total_cost DESC) AS cost_rank,
    sum(total_cost) OVER (ORDER BY total_cost DESC)::DECIMAL(28, 2) AS cumulative_cost,
    cumulative_cost::DOUBLE / nullif(sum(total_cost) OVER (), 0)::DOUBLE AS cumulative_share
FROM visits
WHERE patient_id IS NOT NULL
GROUP BY patient_id
