SELECT
    series_id,
    'gas_storage_backfill_2010-01-01_to_' || pulled_on || '.txt' AS file_name,
    pull_id,
    count(place) AS records,
    min(period) AS oldest_period,
    max(period) AS newest_period,
    sum(value) AS value_sum
FROM ${landed_elements}
WHERE source = 'gas_storage'
GROUP BY ALL
