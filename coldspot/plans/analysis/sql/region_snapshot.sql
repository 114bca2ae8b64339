WITH regions AS (SELECT *, DATE '2026-03-27' AS run_date FROM dim_region)
SELECT
    regions.region_key, region_name,
    stock.date AS storage_date, gas_total, draw,
    demand.date AS degree_day_date, degree_days,
    price.date AS price_date, gas_price
FROM regions
ASOF LEFT JOIN ${stocks} AS stock ON stock.region_key = regions.region_key AND stock.date <= run_date
ASOF LEFT JOIN ${demand} AS demand ON demand.region_key = regions.region_key AND demand.date <= run_date
ASOF LEFT JOIN ${prices} AS price
    ON price_region = coalesce(benchmark_key, regions.region_key) AND price.date <= run_date
