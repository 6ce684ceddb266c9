SELECT
    hospital_id, threshold_days,
    count(*) AS total_visits,
    count(*) FILTER (gap <= threshold_days) AS total_readmissions,
    (2000 * total_readmissions + total_visits) // (2 * total_visits) / 1000 AS readmission_rate,
    count(*) FILTER (gap BETWEEN 1 AND threshold_days) AS positive_gap_readmissions
FROM (SELECT hospital_id, gap, unnest([7, 14, 30, 60, 90]) AS threshold_days FROM visits)
GROUP BY hospital_id, threshold_days
