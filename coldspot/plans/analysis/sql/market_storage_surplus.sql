SELECT
    benchmark_key,
    date AS week_end,
    count(*) AS regions,
    sum(gas_total) AS gas_total,
    sum(band_mean) AS normal_total,
    sum(gas_total) / nullif(sum(band_mean), 0) - 1 AS surplus,
    mean_price
FROM ${storage_five_year_band}
JOIN dim_region ON region_key = storage_region
LEFT JOIN ${weekly_price_rollup} AS weeks ON price_region = benchmark_key AND weeks.week_end = date
WHERE benchmark_key IS NOT NULL AND dayname(date) = 'Friday'
GROUP BY benchmark_key, date, mean_price
