SELECT
    region_key, week_end,
    ((week_end - DATE '1997-01-10') // 7 + 1)::INT AS week_number,
    region_name, degree_days, gas_total, draw, mean_price, days AS price_days
FROM ${demand}
JOIN ${stocks} USING (region_key, date)
JOIN dim_region USING (region_key)
JOIN ${weekly_price_rollup} ON price_region = benchmark_key AND week_end = date
