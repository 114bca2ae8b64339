SELECT
    region.region_key,
    price.date,
    gas_price,
    max(stock.date) AS storage_date,
    arg_max(gas_total, stock.date) AS gas_total,
    max(demand.date) AS degree_day_date,
    arg_max(degree_days, demand.date) AS degree_days
FROM dim_region AS region
JOIN ${prices} AS price ON price_region = benchmark_key
LEFT JOIN ${stocks} AS stock
    ON stock.region_key = region.region_key AND stock.date BETWEEN price.date - 13 AND price.date
LEFT JOIN ${demand} AS demand
    ON demand.region_key = region.region_key AND demand.date BETWEEN price.date - 13 AND price.date
WHERE stock.date IS NOT NULL OR demand.date IS NOT NULL
GROUP BY ALL
