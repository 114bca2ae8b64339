SELECT source, date, region_key, value, region_name, ((date - DATE '1997-01-04') // 7 + 1)::INT AS week_number
FROM (
    SELECT source, date, region_key, value FROM ${stream_feed_file_loads}
    UNION ALL
    SELECT 'degree_days', date, degree_day_region, degree_days::DECIMAL(18, 6) FROM ${stream_report_loads}
)
JOIN dim_region USING (region_key)
