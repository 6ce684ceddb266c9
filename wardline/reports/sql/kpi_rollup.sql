SELECT
    grouping(hospital_city, diagnosis_category, admission_year)::INT AS rolled_up,
    hospital_city, diagnosis_category, admission_year,
    count(*) AS total_visits,
    sum(flag)::BIGINT AS total_readmissions,
    (2000 * total_readmissions + total_visits) // (2 * total_visits) / 1000 AS readmission_rate,
    sum(cost)::DECIMAL(28, 2) AS total_cost,
    avg(cost) AS avg_cost
FROM (SELECT *, year(admission_date)::INT AS admission_year FROM visits)
GROUP BY CUBE (hospital_city, diagnosis_category, admission_year)
HAVING total_visits > 0
