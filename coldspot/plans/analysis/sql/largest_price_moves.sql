WITH moves AS (
    SELECT
        *,
        lag(date) OVER history AS previous_date,
        CAST(gas_price::DECIMAL(19, 6) - lag(gas_price) OVER history AS DECIMAL(19, 6)) AS move
    FROM ${prices}
    WINDOW history AS (PARTITION BY price_region ORDER BY date)
),
coldest AS (
    SELECT price_region, date AS week_end, region_key AS coldest_region, degree_days
    FROM ${demand}
    JOIN (SELECT region_key, unnest([region_key, benchmark_key]) AS price_region FROM dim_region) USING (region_key)
    QUALIFY row_number() OVER (PARTITION BY price_region, date ORDER BY degree_days DESC, region_key) = 1
)
SELECT
    price_region,
    row_number() OVER (PARTITION BY price_region ORDER BY abs(move) DESC, date)::INT AS move_rank,
    date, previous_date, gas_price, move, coldest_region, degree_days
FROM moves
LEFT JOIN coldest USING (price_region, week_end)
WHERE move IS NOT NULL
QUALIFY move_rank <= 10
