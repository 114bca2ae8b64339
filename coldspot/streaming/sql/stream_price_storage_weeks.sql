WITH readings AS (
    SELECT source, region_key, date, arg_max(value, publication) AS value
    FROM ${filled_records}
    JOIN series_catalog USING (series_id)
    GROUP BY ALL
)
SELECT stock.region_key, stock.date AS week_end, stock.value AS gas_total, max(price.date) AS price_date,
    arg_max(price.value, price.date) AS gas_price
FROM readings AS stock
JOIN dim_region USING (region_key)
JOIN readings AS price ON price.region_key = benchmark_key AND price.date BETWEEN stock.date - 6 AND stock.date
WHERE stock.source = 'gas_storage' AND price.source = 'gas_price' AND dayname(stock.date) = 'Friday'
GROUP BY ALL
