WITH judged AS (
    SELECT
        v.hospital_id, v.flag,
        person.patient_id IS NOT NULL AS identified,
        CASE
            WHEN v.flag = 0 THEN NULL
            WHEN NOT identified THEN 'unidentified'
            WHEN p.hospital_id IS NOT DISTINCT FROM v.hospital_id
                AND p.diagnosis_code IS NOT DISTINCT FROM v.diagnosis_code
                AND p.admission_date = v.admission_date AND p.discharge_date = v.discharge_date
                THEN 'double entry'
            WHEN v.gap < 0 AND p.discharge_date - p.admission_date > 365 THEN 'unclosed'
            WHEN v.gap <= 0 AND p.hospital_id <> v.hospital_id THEN 'transfer'
            WHEN v.gap < 0 THEN 'overlap'
            ELSE 'return'
        END AS cause
    FROM visits AS v LEFT JOIN visits AS p
        ON p.patient_id IS NOT DISTINCT FROM v.patient_id AND p.place = v.place - 1
    LEFT JOIN personal_ids AS person ON person.patient_id = v.patient_id
)
SELECT
    hospital_id,
    count(*) AS total_visits,
    sum(flag)::BIGINT AS total_readmissions,
    count(*) FILTER (cause = 'unidentified') AS unidentified,
    count(*) FILTER (cause = 'double entry') AS double_entries,
    count(*) FILTER (cause = 'unclosed') AS unclosed_stays,
    count(*) FILTER (cause = 'transfer') AS transfers,
    count(*) FILTER (cause = 'overlap') AS "overlaps",
    count(*) FILTER (cause = 'return') AS "returns",
    (2000 * total_readmissions + total_visits) // (2 * total_visits) / 1000 AS readmission_rate,
    (2000 * "returns" + count(*) FILTER (identified))
        // nullif(2 * count(*) FILTER (identified), 0) / 1000 AS return_rate
FROM judged
GROUP BY hospital_id
