SELECT date, region_key AS storage_region, value AS gas_total, outcome
FROM ${loaded_feeds}
WHERE source = 'gas_storage'
