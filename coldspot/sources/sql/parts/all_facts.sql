SELECT 'gas_price' AS source, price_region AS region_key, date, gas_price AS value FROM fact_gas_price
UNION ALL SELECT 'gas_storage', storage_region, date, gas_total FROM fact_gas_storage
UNION ALL SELECT 'degree_days', degree_day_region, date, degree_days::DECIMAL(18, 6) FROM fact_degree_days
