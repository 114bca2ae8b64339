SELECT
    now.storage_region,
    now.date,
    now.gas_total,
    CAST(week_ago.gas_total::DECIMAL(19, 6) - now.gas_total AS DECIMAL(19, 6)) AS draw,
    CAST(now.gas_total::DECIMAL(19, 6) - year_ago.gas_total AS DECIMAL(19, 6)) AS year_change,
    CASE sign(draw) WHEN 1 THEN 'withdrawal' WHEN -1 THEN 'injection' WHEN 0 THEN 'flat' END AS direction
FROM fact_gas_storage AS now
LEFT JOIN fact_gas_storage AS week_ago ON week_ago.storage_region = now.storage_region AND week_ago.date = now.date - 7
LEFT JOIN fact_gas_storage AS year_ago
    ON year_ago.storage_region = now.storage_region AND year_ago.date = now.date - 364
