WITH markers AS (
    SELECT
        path,
        count(line_no)::INT AS line_count,
        min(line_no) FILTER (starts_with(trimmed, 'LAST DATE')) AS date_line,
        min(line_no) FILTER (starts_with(trimmed, 'ALABAMA')) AS start_line,
        min(line_no) FILTER (trimmed = 'REGION') AS end_line,
        arg_min(right(line, 12), line_no) FILTER (starts_with(trimmed, 'LAST DATE')) AS ending,
        regexp_replace(trim(ending, ${white_space}), ' +', ' ', 'g') AS printed
    FROM report_files
    LEFT JOIN (SELECT *, trim(line, ${white_space}) AS trimmed FROM ${clean_report_lines}) USING (path)
    GROUP BY path
)
SELECT
    path, line_count, date_line, start_line, end_line,
    greatest(coalesce(end_line, line_count + 1) - start_line, 0) AS body_lines,
    CASE
        WHEN regexp_full_match(printed, '[A-Za-z]{3} \d\d?, \d{4}') AND NOT ends_with(printed, '0000')
        THEN try_strptime(printed, '%b %d, %Y')::DATE
    END AS report_date,
    report_date - 1 AS shifted_date
FROM markers
