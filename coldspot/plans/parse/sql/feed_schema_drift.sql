WITH elements AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS element FROM ${feed_arrays}
),
fields AS (
    SELECT
        *,
        unnest(list_distinct(json_keys(element))) AS field_name,
        list_reverse(json_keys(element)) AS names,
        list_reverse(json_type(element, '$.*')) AS types
    FROM elements
)
SELECT
    source,
    year(modification_time)::INT AS landed_year,
    field_name,
    regexp_replace(lower(types[list_position(names, field_name)]), 'u?bigint|double', 'number')
        .replace('varchar', 'string') AS json_type,
    count(*) AS elements,
    count(DISTINCT path) AS files,
    count(DISTINCT series_id) AS series
FROM fields
GROUP BY ALL
