WITH calendar AS (
    SELECT date, ${friday_of_date} - 6 AS start_of_week
    FROM (SELECT unnest(generate_series(DATE '1997-01-10', DATE '2028-03-27', INTERVAL 1 DAY))::DATE AS date)
)
SELECT
    date,
    dense_rank() OVER (ORDER BY start_of_week)::INT AS week_number,
    month(date)::INT AS month_number,
    quarter(date)::INT AS quarter_number,
    year(date)::INT AS year,
    dayname(date) AS day_name,
    monthname(date) AS month_name,
    start_of_week,
    date_trunc('month', date)::DATE AS start_of_month,
    date_trunc('quarter', date)::DATE AS start_of_quarter,
    date_trunc('year', date)::DATE AS start_of_year,
    count(value) FILTER (source = 'gas_price') AS gas_price_regions,
    count(value) FILTER (source = 'gas_storage') AS gas_storage_regions,
    count(value) FILTER (source = 'degree_days') AS degree_days_regions
FROM calendar
LEFT JOIN ${all_facts} USING (date)
GROUP BY date, start_of_week
