WITH moments AS (
    SELECT
        region_key,
        count(*) AS weeks,
        nullif(corr(degree_days, draw), 'NaN') AS shared,
        nullif(corr(degree_days, price_change), 'NaN') AS demand_link,
        nullif(corr(draw, price_change), 'NaN') AS draw_link,
        if(shared ^ 2 <= 0.999999, 1 - shared ^ 2, NULL) AS unshared,
        (demand_link - shared * draw_link) / unshared AS demand_weight,
        (draw_link - shared * demand_link) / unshared AS draw_weight,
        demand_weight * stddev_pop(price_change) / stddev_pop(degree_days) AS demand_slope,
        draw_weight * stddev_pop(price_change) / stddev_pop(draw) AS draw_slope,
        avg(price_change) - demand_slope * avg(degree_days) - draw_slope * avg(draw) AS intercept
    FROM ${market_weeks}
    WHERE price_change IS NOT NULL
    GROUP BY region_key
)
SELECT
    region_key,
    weeks,
    intercept,
    demand_slope,
    draw_slope,
    demand_weight * demand_link + draw_weight * draw_link AS r_squared
FROM moments
WHERE weeks >= 10
