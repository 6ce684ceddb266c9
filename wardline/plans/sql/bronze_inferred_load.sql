WITH loadable AS (
    SELECT
        folder, file_id, string_split(lower(f.header), ',') AS names,
        landed_at < TIMESTAMPTZ '2025-02-20 00:00:00+00' AS early
    FROM first_lines AS f JOIN expected_headers AS e USING (folder)
    WHERE list_contains(names, split_part(e.header, ',', 1))
        AND NOT list_contains(names, '') AND list_unique(names) = len(names)
),
inferred AS (
    SELECT DISTINCT folder, unnest(names) AS column_name
    FROM (SELECT * FROM loadable QUALIFY early = max(early) OVER (PARTITION BY folder))
)
SELECT folder, file_id, line_no, column_name, v[list_position(names, column_name)] AS value
FROM data_lines JOIN loadable USING (folder, file_id) JOIN inferred USING (folder)
