SELECT region_key, date, degree_days, draw, units, price, price_change
FROM ${draw_weeks}
JOIN dim_region USING (region_key)
JOIN ${price_weeks} USING (benchmark_key, date)
