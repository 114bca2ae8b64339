SELECT
    pull_id, lowest.source, lowest.series_id, page_offset AS failed_offset,
    CASE
        WHEN fetched_at IS NULL THEN 'missing_page'
        WHEN status IS NULL THEN 'no_response'
        WHEN status <> 200 THEN 'http_error'
        ELSE 'bad_body'
    END AS reason,
    status,
    coalesce(sum(len(elements)) OVER (PARTITION BY pull_id), 0)::BIGINT AS records_lost
FROM ${walked_pages}
JOIN (SELECT pull_id, arg_min(api_pages, page_offset) AS lowest FROM api_pages GROUP BY pull_id) USING (pull_id)
QUALIFY elements IS NULL
