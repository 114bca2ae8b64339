SELECT
    path, source, region_key,
    count(*) AS rows_loadable,
    count(*) FILTER (stored.date IS NULL) AS rows_lost,
    min(date) FILTER (stored.date IS NULL) AS first_lost,
    max(date) FILTER (stored.date IS NULL) AS last_lost
FROM ${loadable_readings}
LEFT JOIN ${all_facts} AS stored USING (source, region_key, date)
WHERE processed
GROUP BY ALL
HAVING rows_lost > 0
