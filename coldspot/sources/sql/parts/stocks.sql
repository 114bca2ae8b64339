-- The storage readings, each with the draw since exactly a week before.
SELECT now.storage_region AS region_key, now.date, now.gas_total,
    CAST(earlier.gas_total::DECIMAL(19, 6) - now.gas_total AS DECIMAL(19, 6)) AS draw
FROM fact_gas_storage AS now
LEFT JOIN fact_gas_storage AS earlier ON earlier.storage_region = now.storage_region AND earlier.date = now.date - 7
WHERE now.gas_total IS NOT NULL
