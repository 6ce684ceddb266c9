WITH years AS (
    SELECT hospital_id, year(admission_date)::INT AS y, count(*) AS n, avg(flag) AS r
    FROM visits WHERE admission_date IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT
        b.hospital_id, b.y AS admission_year, a.n AS previous_visits, b.n AS total_visits,
        a.r AS previous_rate, b.r AS rate
    FROM years AS a JOIN years AS b
        ON a.hospital_id IS NOT DISTINCT FROM b.hospital_id AND b.y = a.y + 1
),
diagnoses AS (
    SELECT
        c.*, diagnosis_code,
        count(*) FILTER (year(admission_date) < admission_year) / min(previous_visits) AS w0,
        count(*) FILTER (year(admission_date) = admission_year) / min(total_visits) AS w1,
        avg(flag) FILTER (year(admission_date) < admission_year) AS r0,
        avg(flag) FILTER (year(admission_date) = admission_year) AS r1
    FROM changes AS c JOIN visits AS v ON v.hospital_id IS NOT DISTINCT FROM c.hospital_id
    WHERE year(admission_date) IN (admission_year - 1, admission_year)
    GROUP BY ALL
)
SELECT
    hospital_id, admission_year, previous_visits, total_visits, previous_rate, rate,
    sum((w1 - w0) * coalesce((r0 + r1) / 2, r0, r1)) AS mix_effect,
    sum((w1 + w0) / 2 * coalesce(r1 - r0, 0)) AS rate_effect
FROM diagnoses
GROUP BY ALL
