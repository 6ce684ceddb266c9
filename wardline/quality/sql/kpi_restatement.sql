SELECT
    hospital_id, diagnosis_desc,
    CASE
        WHEN bool_and(scope = 'raw') THEN 'added'
        WHEN bool_and(scope = 'early') THEN 'removed'
        ELSE 'changed'
    END AS change,
    count(*) FILTER (scope = 'early') AS old_visits,
    count(*) FILTER (scope = 'raw') AS new_visits,
    count(*) FILTER (scope = 'early' AND flag = 1) AS old_readmissions,
    count(*) FILTER (scope = 'raw' AND flag = 1) AS new_readmissions,
    sum(cost) FILTER (scope = 'early')::DECIMAL(28, 2) AS old_cost,
    sum(cost) FILTER (scope = 'raw')::DECIMAL(28, 2) AS new_cost
FROM scoped_visits
WHERE scope IN ('early', 'raw') AND admission_date < DATE '2024-07-01'
GROUP BY hospital_id, diagnosis_desc
HAVING old_visits <> new_visits
    OR old_readmissions <> new_readmissions
    OR old_cost IS DISTINCT FROM new_cost
