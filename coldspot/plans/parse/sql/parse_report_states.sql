SELECT path, line_no, archive, date, state, region_key, value
FROM ${counted_lines}
WHERE date IS NOT NULL
QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY path)
