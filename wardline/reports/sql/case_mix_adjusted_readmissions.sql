SELECT
    hospital_id,
    count(*) AS total_visits,
    sum(flag)::BIGINT AS observed,
    sum(stratum_rate) AS expected,
    observed / nullif(expected, 0) AS ratio
FROM (SELECT *, avg(flag) OVER (PARTITION BY diagnosis_desc, age_band) AS stratum_rate FROM visits)
GROUP BY hospital_id
