SELECT
    to_timestamp((floor(epoch(landed_at) / 604800) - weeks_back) * 604800) AS window_start,
    hospital_id,
    count(*) AS rows_received,
    count(*) FILTER (visit_id IS NULL OR patient_id IS NULL) AS missing_id_rows,
    count(*) FILTER (
        admission_date IS NOT NULL AND a.as_date IS NULL
        OR discharge_date IS NOT NULL AND d.as_date IS NULL
        OR cost IS NOT NULL AND c.as_amount IS NULL
    ) AS unreadable_rows
FROM (SELECT *, unnest([0, 1, 2, 3]) AS weeks_back FROM visit_raw)
LEFT JOIN readings AS a ON a.text = admission_date
LEFT JOIN readings AS d ON d.text = discharge_date
LEFT JOIN readings AS c ON c.text = cost
GROUP BY ALL
