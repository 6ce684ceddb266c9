WITH gold AS (
    SELECT hospital_id, count(*) AS n, sum(total_visits) AS visits, sum(total_cost) AS spent
    FROM kpi GROUP BY ALL
)
SELECT
    s.hospital_id,
    count(*) AS bronze_rows,
    coalesce(sum(cost), 0)::DECIMAL(28, 2) AS bronze_cost,
    count(*) FILTER (NOT is_current) AS superseded_rows,
    coalesce(sum(cost) FILTER (NOT is_current), 0)::DECIMAL(28, 2) AS superseded_cost,
    count(*) FILTER (is_current) AS silver_rows,
    coalesce(sum(cost) FILTER (is_current), 0)::DECIMAL(28, 2) AS silver_cost,
    coalesce(gold.n, 0) AS gold_rows,
    coalesce(gold.visits, 0)::BIGINT AS gold_visits,
    coalesce(gold.spent, 0)::DECIMAL(28, 2) AS gold_cost
FROM scoped_sendings AS s LEFT JOIN gold ON gold.hospital_id IS NOT DISTINCT FROM s.hospital_id
WHERE scope = 'raw'
GROUP BY ALL
