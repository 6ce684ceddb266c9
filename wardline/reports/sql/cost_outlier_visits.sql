WITH quartiles AS (
    SELECT
        diagnosis_code,
        list(cost ORDER BY cost)[ceil(count(*) / 4)::INT] AS lower_quartile,
        list(cost ORDER BY cost)[ceil(3 * count(*) / 4)::INT] AS upper_quartile,
        upper_quartile::DECIMAL(28, 2) - lower_quartile AS spread
    FROM visits WHERE cost IS NOT NULL
    GROUP BY diagnosis_code
)
SELECT
    visit_id, hospital_id, diagnosis_code, cost, lower_quartile, upper_quartile,
    if(cost > upper_quartile, 'high', 'low') AS side
FROM visits JOIN quartiles USING (diagnosis_code)
WHERE cost > upper_quartile + 3 * spread OR cost < lower_quartile - 3 * spread
