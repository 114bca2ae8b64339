WITH bases AS (
    SELECT
        region_key,
        own.week_end,
        own.date,
        CAST(own.gas_price::DECIMAL(19, 6) - national.gas_price AS DECIMAL(19, 6)) AS basis
    FROM dim_region
    JOIN ${prices} AS own ON own.price_region = region_key
    JOIN ${prices} AS national ON national.price_region = benchmark_key AND national.date = own.date
),
weeks AS (
    SELECT
        region_key,
        week_end,
        count(*)::INT AS days,
        sum(basis) AS total,
        first(basis ORDER BY abs(basis) DESC, date) AS widest_basis,
        first(date ORDER BY abs(basis) DESC, date) AS widest_date
    FROM bases
    GROUP BY region_key, week_end
)
SELECT
    region_key,
    week_end,
    days,
    ${six_place_mean}::DECIMAL(19, 6) AS mean_basis,
    widest_basis,
    widest_date,
    degree_days
FROM weeks
LEFT JOIN (SELECT * RENAME (date AS week_end) FROM ${demand}) USING (region_key, week_end)
