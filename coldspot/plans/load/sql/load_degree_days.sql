WITH incoming AS (
    SELECT 'degree_days' AS source, region_key, date, degree_days AS value, exact_mean
    FROM ${report_figures}
    WHERE NOT processed
    QUALIFY loadable
        AND row_number() OVER (PARTITION BY region_key, date ORDER BY modification_time DESC, path DESC) = 1
)
SELECT date, region_key AS degree_day_region, merged.value::INT AS degree_days, exact_mean, outcome
FROM ${merged_facts} AS merged
LEFT JOIN incoming USING (source, region_key, date)
WHERE source = 'degree_days'
