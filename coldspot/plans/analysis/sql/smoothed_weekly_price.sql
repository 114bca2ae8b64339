SELECT
    price_region,
    week_end,
    mean_price,
    lag(smoothed) OVER (PARTITION BY price_region ORDER BY week_end) AS forecast,
    smoothed
FROM (
    SELECT
        benchmark_key AS price_region,
        date AS week_end,
        price AS mean_price,
        list_reduce(history, lambda forecast, next_price: 0.2 * next_price + 0.8 * forecast) AS smoothed
    FROM (SELECT *, list(price) OVER (PARTITION BY benchmark_key ORDER BY date) AS history FROM ${price_weeks})
)
