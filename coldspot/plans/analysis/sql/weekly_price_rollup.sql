SELECT
    price_region,
    week_end,
    days,
    ${six_place_mean}::DECIMAL(18, 6) AS mean_price,
    low_price,
    high_price,
    first_price,
    last_price
FROM (
    SELECT
        price_region,
        week_end,
        count(*)::INT AS days,
        sum(gas_price) AS total,
        min(gas_price) AS low_price,
        max(gas_price) AS high_price,
        arg_min(gas_price, date) AS first_price,
        arg_max(gas_price, date) AS last_price
    FROM ${prices}
    GROUP BY ALL
)
