WITH fridays AS (
    SELECT * FROM ${demand} WHERE dayname(date) = 'Friday'
),
thresholds AS (
    SELECT region_key, list_sort(list(degree_days))[(count(*) * 9 + 9) // 10] AS threshold
    FROM fridays GROUP BY region_key
),
cold AS (
    SELECT *, date - 7 * row_number() OVER (PARTITION BY region_key ORDER BY date)::INT AS run
    FROM fridays
    JOIN thresholds USING (region_key)
    WHERE degree_days > 0 AND degree_days >= threshold
),
snaps AS (
    SELECT region_key, min(date) AS first_week, max(date) AS last_week, count(*)::INT AS weeks, threshold,
        sum(degree_days)::BIGINT AS degree_day_total
    FROM cold
    GROUP BY region_key, run, threshold
    HAVING weeks >= 2
)
SELECT
    snaps.*,
    CAST(opening.gas_total::DECIMAL(19, 6) - closing.gas_total AS DECIMAL(19, 6)) AS storage_draw,
    (
        SELECT max(gas_price) FROM fact_gas_price AS price
        WHERE price_region = benchmark_key AND price.date BETWEEN first_week - 6 AND last_week
    ) AS peak_price
FROM snaps
LEFT JOIN dim_region USING (region_key)
LEFT JOIN fact_gas_storage AS opening ON opening.storage_region = region_key AND opening.date = first_week - 7
LEFT JOIN fact_gas_storage AS closing ON closing.storage_region = region_key AND closing.date = last_week
