WITH expectations AS (
    SELECT source, region_key, true AS expected
    FROM series_catalog
    WHERE source IN ('gas_price', 'gas_storage') AND region_key IS NOT NULL
    UNION SELECT 'degree_days', region_key, true FROM state_weights
)
SELECT
    source,
    region_key,
    expected IS NOT NULL AS expected,
    count(date) AS row_count,
    count(date) FILTER (value IS NULL) AS null_values,
    count(date) FILTER (source <> 'gas_price' AND dayname(date) <> 'Friday') AS off_friday,
    min(date) FILTER (value IS NOT NULL) AS first_date,
    max(date) FILTER (value IS NOT NULL) AS last_date,
    (DATE '2026-03-27' - last_date)::INT AS days_behind
FROM ${all_facts}
FULL JOIN expectations USING (source, region_key)
GROUP BY 1, 2, 3
