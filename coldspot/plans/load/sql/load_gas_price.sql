SELECT date, region_key AS price_region, value AS gas_price, outcome
FROM ${loaded_feeds}
WHERE source = 'gas_price'
