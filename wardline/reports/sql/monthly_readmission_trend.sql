WITH months AS (
    SELECT
        hospital_id, date_trunc('month', admission_date)::DATE AS admission_month,
        count(*) AS n, sum(flag)::BIGINT AS r
    FROM visits WHERE admission_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.hospital_id, m.admission_month, m.n AS total_visits, m.r AS total_readmissions,
    (2000 * m.r + m.n) // (2 * m.n) / 1000 AS readmission_rate,
    max((2000 * o.r + o.n) // (2 * o.n) / 1000)
        FILTER (o.admission_month = m.admission_month - INTERVAL 1 MONTH) AS previous_month_rate,
    (2000 * sum(o.r) + sum(o.n)) // (2 * sum(o.n)) / 1000 AS rolling_3m_rate
FROM months AS m JOIN months AS o
    ON m.hospital_id IS NOT DISTINCT FROM o.hospital_id
    AND o.admission_month BETWEEN m.admission_month - INTERVAL 2 MONTH AND m.admission_month
GROUP BY ALL
