SELECT
    file_id,
    (place - 1)::INT AS position,
    raw_name,
    replace(lower(trim(raw_name, $white_space)), ' ', '_') AS column_name
FROM layoff_files, unnest(string_split(header_line, ',')) WITH ORDINALITY AS headings (raw_name, place)
