SELECT report_files.*, shifted_date AS date
FROM report_files
JOIN ${report_sections} USING (path)
WHERE shifted_date IS NOT NULL AND path NOT IN (SELECT path FROM ${counted_lines} WHERE value IS NULL)
