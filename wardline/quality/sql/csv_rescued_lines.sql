SELECT
    folder, file_id, line_no,
    CASE
        WHEN stray THEN 'stray_quote'
        WHEN len(v) < len(string_split(header, ',')) THEN 'too_few_fields'
        WHEN len(v) > len(string_split(header, ',')) THEN 'too_many_fields'
    END AS problem,
    if(stray, NULL, len(v))::INT AS field_count,
    line_text
FROM loaded_lines
WHERE problem IS NOT NULL
