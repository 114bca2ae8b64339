SELECT
    coalesce(year(report_date), 0)::INT AS report_year,
    CASE WHEN contains(name, '.') THEN lower(string_split(name, '.')[-1]) ELSE '' END AS extension,
    CASE
        WHEN len(ends) = 0 THEN 'none'
        WHEN len(ends) > 1 THEN 'mixed'
        ELSE replace(replace(ends[1], chr(13), 'cr'), chr(10), 'lf')
    END AS line_ends,
    count(*) AS files,
    count(DISTINCT archive) AS archives,
    count(*) FILTER (contains(content, chr(12))) AS with_form_feed,
    count(*) FILTER (start_line IS NULL) AS without_start,
    count(*) FILTER (end_line IS NULL) AS without_end
FROM (
    SELECT *, string_split(path, '/')[-1] AS name, list_distinct(regexp_extract_all(content, '\r\n|\r|\n')) AS ends
    FROM report_files
)
JOIN ${report_sections} USING (path)
GROUP BY ALL
