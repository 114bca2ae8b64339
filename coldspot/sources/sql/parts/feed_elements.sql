-- The non-blank elements of the feed files, each with its gravest fault.
SELECT
    path, source, series_id, modification_time, element_no, date, value,
    CASE
        WHEN NOT complete THEN 'missing_field'
        WHEN date IS NULL THEN 'bad_date'
        WHEN value IS NULL THEN 'bad_number'
        WHEN element_no > min(element_no) OVER (PARTITION BY path, date) THEN 'repeated_date'
    END AS fault
FROM (
    SELECT * EXCLUDE (elements), unnest(elements) AS element, generate_subscripts(elements, 1)::INT AS element_no
    FROM ${feed_arrays}
), LATERAL ${element_fields}
WHERE NOT blank
