SELECT
    series_id, source, coalesce(region_key, named_key) AS region_key, region_name, region_code, units,
    series_catalog.region_key IS NULL AND named_key IS NOT NULL AS is_linked
FROM series_catalog
LEFT JOIN (
    SELECT trim(region_name, ${white_space}) AS name, min(region_key) AS named_key FROM ${build_dim_region} GROUP BY ALL
) ON name = trim(region_name, ${white_space}) AND name <> ''
