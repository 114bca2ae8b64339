WITH incoming AS (
    SELECT source, region_key, date, arg_max(value, publication) AS value, arg_max(obs_id, publication) AS obs_id
    FROM ${filled_records}
    JOIN series_catalog USING (series_id)
    WHERE source IN ('gas_price', 'gas_storage')
        AND region_key IN (SELECT region_key FROM dim_region)
        AND ${date_in_calendar}
    GROUP BY ALL
)
SELECT
    source, region_key, date,
    CASE outcome WHEN 'inserted' THEN 'insert' ELSE 'update' END AS action,
    old_value, merged.value AS new_value, obs_id
FROM ${merged_facts} AS merged
JOIN incoming USING (source, region_key, date)
WHERE outcome <> 'unchanged'
