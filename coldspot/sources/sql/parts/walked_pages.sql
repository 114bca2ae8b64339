-- The offsets that the walk of each pull asks for, down to the one where it stops.
WITH pages AS (
    SELECT
        * EXCLUDE (document),
        CASE
            WHEN status IS DISTINCT FROM 200 OR NOT ${is_strict_json} THEN NULL
            WHEN json_type(document, '$.response.data') = 'ARRAY' THEN json_extract(document, '$.response.data[*]')
        END AS elements
    FROM (SELECT DISTINCT * RENAME (body AS document) FROM api_pages)
),
requests AS (
    SELECT pull_id, unnest(range(count(*) + 1))::INT * 5000 AS page_offset FROM pages GROUP BY pull_id
)
SELECT *
FROM requests
LEFT JOIN pages USING (pull_id, page_offset)
QUALIFY page_offset <= min(page_offset) FILTER (coalesce(len(elements), 0) = 0) OVER (PARTITION BY pull_id)
