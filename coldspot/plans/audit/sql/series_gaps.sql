SELECT
    source,
    region_key,
    earlier + 7 AS first_missing,
    date - 7 AS last_missing,
    ((date - earlier) // 7 - 1)::INT AS weeks
FROM (
    SELECT *, lag(date) OVER (PARTITION BY source, region_key ORDER BY date) AS earlier
    FROM ${all_facts}
    WHERE source <> 'gas_price' AND value IS NOT NULL AND dayname(date) = 'Friday'
)
WHERE date - earlier > 7
