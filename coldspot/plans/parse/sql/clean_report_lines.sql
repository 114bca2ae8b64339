SELECT
    path,
    generate_subscripts(lines, 1)::INT AS line_no,
    rtrim(replace(unnest(lines), chr(12), ''), ${white_space}) AS line
FROM (
    SELECT path, regexp_split_to_array(regexp_replace(content, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS lines
    FROM report_files
    WHERE content <> ''
)
