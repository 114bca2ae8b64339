WITH incoming AS (
    SELECT source, region_key, date, last(value ORDER BY modification_time, path) AS value
    FROM ${loadable_readings}
    WHERE NOT processed
    GROUP BY ALL
)
FROM ${merged_facts}
