SELECT
    url,
    arg_max(archive, fetch_id) AS archive,
    count(*) AS attempts,
    count(*) FILTER (NOT succeeded) AS failures,
    arg_max_null(status, fetch_id) AS last_status,
    arg_max(fetched_at, fetch_id) AS last_fetched_at,
    CASE
        WHEN arg_max(succeeded, fetch_id) THEN 'recovered'
        WHEN bool_or(succeeded) THEN 'lost'
        ELSE 'never_fetched'
    END AS outcome
FROM (SELECT *, coalesce(status = 200 AND body IS NOT NULL, false) AS succeeded FROM archive_fetches)
GROUP BY url
HAVING failures > 0
