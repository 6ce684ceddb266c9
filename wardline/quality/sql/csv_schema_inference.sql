WITH earliest AS (
    SELECT * FROM first_lines
    QUALIFY 1 = row_number() OVER (PARTITION BY folder ORDER BY landed_at, file_id)
),
pieces AS (
    SELECT
        folder, header, file_id AS first_file,
        generate_subscripts(string_split(header, ','), 1)::INT AS position,
        unnest(string_split(header, ',')) AS column_name
    FROM earliest
),
cells AS (
    SELECT
        folder, position, file_id = first_file AS in_first_file, v[position] AS x,
        [
            if(regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS INT) IS NOT NULL, 'int', ''),
            if(regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), 'double', ''),
            if(try_cast(x AS DATE)::VARCHAR = x AND x LIKE '____-__-__', 'date', ''),
            'string'
        ] AS fits
    FROM pieces JOIN data_lines USING (folder, header)
    WHERE NOT stray AND x IS NOT NULL
),
inferred AS (
    SELECT folder, position, CASE
        WHEN bool_and('int' IN fits) THEN 'int'
        WHEN bool_and('double' IN fits) THEN 'double'
        WHEN bool_and('date' IN fits) THEN 'date'
    END AS data_type
    FROM cells WHERE in_first_file
    GROUP BY ALL
)
SELECT
    folder, position, column_name,
    coalesce(data_type, 'string') AS data_type,
    count(*) FILTER (NOT list_contains(fits, inferred.data_type)) AS misfit_values
FROM pieces LEFT JOIN inferred USING (folder, position) LEFT JOIN cells USING (folder, position)
GROUP BY ALL
