WITH identified AS (SELECT * FROM patients WHERE patient_id IS NOT NULL),
sizes(attributes, group_size) AS (
    SELECT 'name_digest', count(*) FROM identified GROUP BY patient_first_last_name_masked
    UNION ALL
    SELECT 'gender_dob_city', count(*) FROM identified GROUP BY gender, dob, city
    UNION ALL
    SELECT 'gender_birth_year_city', count(*) FROM identified GROUP BY gender, year(dob), city
)
SELECT attributes, group_size, count(*) AS group_count, group_size * count(*) AS patients
FROM sizes
GROUP BY attributes, group_size
