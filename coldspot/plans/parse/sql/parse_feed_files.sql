SELECT path, element_no, elements.source, series_id, date, value, region_key
FROM ${feed_elements} AS elements
LEFT JOIN series_catalog USING (series_id)
QUALIFY count(fault) OVER (PARTITION BY path) = 0
