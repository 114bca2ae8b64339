SELECT
    region_key,
    (floor(degree_days / 50) * 50)::INT AS band,
    count(*) AS weeks,
    count(*) FILTER (draw > 0) AS withdrawal_weeks,
    median(draw) AS median_draw,
    avg(price) AS mean_price
FROM ${market_weeks}
GROUP BY ALL
