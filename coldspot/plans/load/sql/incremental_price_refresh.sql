WITH incoming AS (
    SELECT source, region_key, period AS date, arg_max(value, series_id) AS value
    FROM ${fetch_gas_prices}
    JOIN series_catalog USING (series_id)
    WHERE value IS NOT NULL AND region_key IN (SELECT region_key FROM dim_region)
    GROUP BY ALL
)
SELECT date, region_key AS price_region, value AS gas_price, old_value AS old_price, outcome
FROM ${merged_facts}
WHERE outcome <> 'untouched'
