SELECT
    source,
    path,
    count(*) OVER file AS entries,
    min(processed_at) OVER file AS first_processed_at,
    processed_at AS last_processed_at,
    modification_time,
    length,
    path IN (SELECT path FROM feed_files UNION SELECT path FROM report_files) AS still_landed
FROM (SELECT * REPLACE (trim(path, ${white_space}) AS path) FROM file_ledger)
WHERE path <> ''
WINDOW file AS (PARTITION BY source, path)
QUALIFY 1 = row_number() OVER (
    file ORDER BY processed_at DESC NULLS LAST, modification_time DESC NULLS LAST, length DESC NULLS LAST
)
