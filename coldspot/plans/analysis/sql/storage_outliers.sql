SELECT *, if(gas_total > local_median, 'high', 'low') AS kind
FROM (
    SELECT
        reading.storage_region,
        reading.date,
        reading.gas_total,
        quantile_disc(nearby.gas_total, 0.5) AS local_median,
        count(nearby.gas_total)::INT AS neighbours
    FROM fact_gas_storage AS reading
    JOIN fact_gas_storage AS nearby
        ON nearby.storage_region = reading.storage_region
            AND nearby.date BETWEEN reading.date - 14 AND reading.date + 14
    GROUP BY ALL
)
WHERE neighbours >= 3
    AND local_median > 0
    AND (gas_total > 3 * local_median::DECIMAL(20, 6) OR 3 * gas_total::DECIMAL(20, 6) < local_median)
