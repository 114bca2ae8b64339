SELECT
    archive,
    date,
    count(*) AS files,
    count(DISTINCT content) AS distinct_contents,
    last(path ORDER BY modification_time, path) AS winner_path,
    last(coalesce(lines, 0) ORDER BY modification_time, path)::INT AS winner_lines,
    last(path ORDER BY modification_time, path) FILTER (lines > 0) AS fallback_path
FROM ${sound_reports}
LEFT JOIN (SELECT path, count(*) AS lines FROM ${counted_lines} GROUP BY path) USING (path)
GROUP BY ALL
