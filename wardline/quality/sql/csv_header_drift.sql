WITH files AS (
    SELECT
        folder, file_id, line_count,
        coalesce(string_split(f.header, ','), []) AS names,
        string_split(e.header, ',') AS expected
    FROM (SELECT folder, file_id, count(*) AS line_count FROM all_lines GROUP BY ALL)
    LEFT JOIN first_lines AS f USING (folder, file_id)
    JOIN expected_headers AS e USING (folder)
)
SELECT
    folder, file_id,
    CASE
        WHEN names = expected THEN 'ok'
        WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
        WHEN NOT list_has_any(names, expected) THEN 'no_header'
        ELSE 'changed'
    END AS status,
    coalesce(array_to_string([x FOR x IN expected IF NOT list_contains(names, x)], ','), '')
        AS missing_columns,
    len([x FOR x IN names IF NOT list_contains(expected, x)])::INT AS extra_columns,
    line_count
FROM files
