-- The body lines of all reports whose state has a weight.
SELECT path, line_no, line, archive, shifted_date AS date, state, region_key, population, ${exact_number} AS value
FROM (
    SELECT *, trim(substr(line, 1, 18), ${white_space}) AS state, substr(line, 19, 5) AS number_text
    FROM ${clean_report_lines}
    JOIN ${report_sections} USING (path)
    JOIN (SELECT path, archive FROM report_files) USING (path)
    WHERE line_no >= start_line AND line_no < start_line + body_lines
)
JOIN state_weights USING (archive, state)
