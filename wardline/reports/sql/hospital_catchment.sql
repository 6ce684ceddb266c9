SELECT
    hospital_id, patient_city,
    patient_city = hospital_city AS is_local,
    count(*) AS total_visits,
    sum(flag)::BIGINT AS total_readmissions,
    count(DISTINCT patient_id) AS patients,
    count(*) / sum(count(*)) OVER (PARTITION BY patient_city) AS city_share
FROM visits
GROUP BY hospital_id, patient_city, hospital_city
