SELECT
    v.hospital_id AS from_hospital_id,
    n.hospital_id AS to_hospital_id,
    count(*) AS readmissions,
    count(*) FILTER (n.gap <= 0) AS transfers,
    count(DISTINCT n.patient_id) AS patients,
    sum(n.cost)::DECIMAL(28, 2) AS total_cost,
    count(*) / sum(count(*)) OVER (PARTITION BY v.hospital_id) AS share
FROM visits AS v JOIN visits AS n
    ON n.patient_id IS NOT DISTINCT FROM v.patient_id AND n.place = v.place + 1
WHERE n.flag = 1
GROUP BY v.hospital_id, n.hospital_id
