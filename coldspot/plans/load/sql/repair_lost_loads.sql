WITH incoming AS (
    SELECT source, region_key, date, last(value ORDER BY modification_time, path) AS value
    FROM ${loadable_readings}
    WHERE processed
    GROUP BY ALL
    UNION ALL
    SELECT 'degree_days', region_key, date, last(degree_days ORDER BY modification_time, path)::DECIMAL(18, 6)
    FROM ${report_figures}
    WHERE processed
    GROUP BY region_key, date
    HAVING last(loadable ORDER BY modification_time, path)
)
FROM incoming ANTI JOIN ${all_facts} USING (source, region_key, date)
