WITH RECURSIVE held AS MATERIALIZED (
    SELECT DISTINCT patient_id, diagnosis_code, max(flag) OVER (PARTITION BY patient_id) AS back
    FROM visits WHERE patient_id IS NOT NULL
    QUALIFY diagnosis_code IS NOT NULL
),
holders(patient_id, back, codes, population) AS (
    SELECT patient_id, back, [diagnosis_code], (SELECT count(DISTINCT patient_id) FROM held)
    FROM held
    UNION ALL
    SELECT patient_id, held.back, list_append(codes, diagnosis_code), population
    FROM holders JOIN held USING (patient_id)
    WHERE diagnosis_code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, diagnosis_code) >= greatest(5, population / 1000)
)
SELECT
    codes AS diagnosis_codes,
    len(codes)::INT AS set_size,
    count(*) AS patients,
    count(*) / population AS support,
    sum(back)::BIGINT AS readmitted_patients
FROM holders
WHERE len(codes) >= 2
GROUP BY codes, population
