WITH faults AS (
    SELECT
        path,
        CASE
            WHEN date_line IS NULL THEN 'no_date_line'
            WHEN report_date IS NULL THEN 'bad_date'
            ELSE 'bad_number'
        END AS reason,
        CASE WHEN report_date IS NULL THEN date_line ELSE bad_line END AS line_no
    FROM ${report_sections}
    LEFT JOIN (
        SELECT path, min(line_no) AS bad_line FROM ${counted_lines} WHERE value IS NULL GROUP BY path
    ) USING (path)
    WHERE report_date IS NULL OR bad_line IS NOT NULL
)
SELECT path, archive, reason, line_no, line
FROM faults
JOIN report_files USING (path)
LEFT JOIN ${clean_report_lines} USING (path, line_no)
