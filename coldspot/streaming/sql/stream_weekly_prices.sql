WITH current_prices AS (
    SELECT series_id, date, arg_max(value, publication) AS price
    FROM ${filled_records}
    JOIN series_catalog USING (series_id)
    WHERE source = 'gas_price'
    GROUP BY ALL
),
weeks AS (
    SELECT series_id, ${friday_of_date} AS week_end, count(*)::INT AS days, sum(price) AS total,
        max(price) AS high_price, arg_max(price, date) AS last_price
    FROM current_prices
    GROUP BY ALL
)
SELECT series_id, week_end, days, ${six_place_mean}::DECIMAL(18, 6) AS mean_price, high_price, last_price FROM weeks
