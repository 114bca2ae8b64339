WITH placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY region_key ORDER BY degree_days) AS demand_place,
        row_number() OVER (PARTITION BY region_key ORDER BY draw) AS draw_place,
        row_number() OVER (PARTITION BY region_key ORDER BY units) AS price_place
    FROM ${market_weeks}
),
ranked AS (
    SELECT
        region_key,
        avg(demand_place) OVER (PARTITION BY region_key, degree_days) AS demand_rank,
        avg(draw_place) OVER (PARTITION BY region_key, draw) AS draw_rank,
        avg(price_place) OVER (PARTITION BY region_key, units) AS price_rank
    FROM placed
)
SELECT
    region_key,
    count(*) AS weeks,
    if(weeks >= 3, nullif(corr(demand_rank, draw_rank), 'NaN'), NULL) AS demand_draw,
    if(weeks >= 3, nullif(corr(demand_rank, price_rank), 'NaN'), NULL) AS demand_price,
    if(weeks >= 3, nullif(corr(draw_rank, price_rank), 'NaN'), NULL) AS draw_price
FROM ranked
GROUP BY region_key
