WITH winters AS (
    SELECT
        source,
        region_key,
        if(month(date) >= 11, year(date), year(date) - 1)::INT AS winter,
        count(*)::INT AS readings,
        sum(value) AS total,
        avg(value) AS mean,
        max(value) AS peak,
        arg_min(value, date) AS opening,
        arg_max(value, date) AS closing
    FROM ${all_facts}
    WHERE value IS NOT NULL AND month(date) IN (11, 12, 1, 2, 3)
    GROUP BY ALL
)
SELECT
    demand.region_key,
    demand.winter,
    demand.readings AS weeks,
    demand.total::BIGINT AS degree_day_total,
    rank() OVER (PARTITION BY demand.region_key ORDER BY demand.total DESC)::INT AS cold_rank,
    stock.opening AS opening_storage,
    stock.closing AS closing_storage,
    CAST(stock.opening::DECIMAL(19, 6) - stock.closing AS DECIMAL(19, 6)) AS net_draw,
    price.mean AS mean_price,
    price.peak AS peak_price
FROM winters AS demand
LEFT JOIN dim_region USING (region_key)
LEFT JOIN winters AS stock
    ON stock.source = 'gas_storage' AND stock.region_key = demand.region_key AND stock.winter = demand.winter
LEFT JOIN winters AS price
    ON price.source = 'gas_price' AND price.region_key = benchmark_key AND price.winter = demand.winter
WHERE demand.source = 'degree_days'
