WITH facts AS (
    SELECT *, count(*) OVER (PARTITION BY source, region_key, date) AS copies FROM ${all_facts}
),
counts AS (
    SELECT
        'fact_' || source AS table_name,
        count(copies) FILTER (copies > 1 OR region_key IS NULL OR date IS NULL) AS primary_key,
        count(copies) FILTER (NOT ${date_in_calendar}) AS fk_date,
        count(region_key) FILTER ((region_key IN (SELECT region_key FROM dim_region)) IS NOT TRUE) AS fk_region
    FROM (VALUES ('gas_price'), ('gas_storage'), ('degree_days')) AS sources (source)
    LEFT JOIN facts USING (source)
    GROUP BY source
)
FROM counts UNPIVOT (violations FOR constraint_name IN (primary_key, fk_date, fk_region))
UNION ALL
SELECT 'dim_date', 'primary_key', 0
UNION ALL
SELECT 'dim_region', 'primary_key', count(*)
FROM (FROM dim_region QUALIFY region_key IS NULL OR count(*) OVER (PARTITION BY region_key) > 1)
