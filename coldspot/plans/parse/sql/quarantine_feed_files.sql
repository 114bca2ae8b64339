SELECT path, source, series_id, fault AS reason, min(element_no) AS first_element, count(*)::INT AS bad_elements
FROM ${feed_elements}
WHERE fault IS NOT NULL
GROUP BY path, source, series_id, fault
QUALIFY 1 = row_number() OVER (
    PARTITION BY path ORDER BY list_position(['missing_field', 'bad_date', 'bad_number', 'repeated_date'], fault)
)
UNION ALL
SELECT path, source, series_id, 'bad_json', NULL, NULL FROM ${feed_arrays} WHERE elements IS NULL
