SELECT
    v.hospital_id, v.diagnosis_desc,
    count(*) AS total_visits,
    count(n.flag) AS followed_visits,
    (2000 * followed_visits + total_visits) // (2 * total_visits) / 1000 AS readmission_rate,
    count(*) FILTER (n.hospital_id = v.hospital_id) AS same_hospital,
    count(*) FILTER (n.diagnosis_desc = v.diagnosis_desc) AS same_diagnosis,
    coalesce(sum(n.cost), 0)::DECIMAL(28, 2) AS readmission_cost
FROM visits AS v LEFT JOIN (SELECT * FROM visits WHERE flag = 1) AS n
    ON n.patient_id IS NOT DISTINCT FROM v.patient_id AND n.place = v.place + 1
GROUP BY v.hospital_id, v.diagnosis_desc
