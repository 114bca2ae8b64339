SELECT region_key, region_name, region_code, benchmark_key, false AS is_new FROM dim_region
UNION ALL
SELECT (SELECT coalesce(max(region_key), 0) FROM dim_region) + row_number() OVER (ORDER BY name), name, code, NULL, true
FROM (
    SELECT trim(region_name, ${white_space}) AS name, min(region_code) AS code
    FROM series_catalog
    WHERE region_key IS NULL
    GROUP BY name
)
ANTI JOIN (SELECT trim(region_name, ${white_space}) AS name FROM dim_region) USING (name)
WHERE name <> ''
