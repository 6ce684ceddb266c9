WITH nights AS (
    SELECT
        hospital_id, bed_count,
        unnest(generate_series(
            admission_date,
            least(discharge_date - 1, (SELECT max(admission_date) FROM visits)),
            INTERVAL 1 DAY
        ))::DATE AS census_date
    FROM visits WHERE hospital_id IS NOT NULL AND admission_date < discharge_date
)
SELECT
    hospital_id, census_date, count(*) AS occupied_beds, bed_count,
    CASE WHEN bed_count > 0 THEN occupied_beds / bed_count END AS occupancy
FROM nights
GROUP BY hospital_id, census_date, bed_count
