-- The elements of the newest complete pull per source, series and day; one null row for its closing page.
WITH pages AS ${walked_pages},
winners AS (
    SELECT source, series_id, fetched_at::DATE AS pulled_on, max(pull_id) AS pull_id
    FROM pages
    WHERE page_offset = 0 AND pull_id IN (SELECT pull_id FROM pages WHERE len(elements) = 0)
    GROUP BY ALL
),
members AS (
    SELECT pull_id, page_offset, unnest(elements) AS element, generate_subscripts(elements, 1) AS place, unnest([0])
    FROM pages
)
SELECT winners.*, page_offset, place, date AS period, value
FROM winners JOIN members USING (pull_id), LATERAL ${element_fields}
