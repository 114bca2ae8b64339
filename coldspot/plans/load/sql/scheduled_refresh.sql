WITH files AS (
    SELECT source, path, path IN (SELECT path FROM ${quarantine_feed_files}) AS rejected
    FROM feed_files
    WHERE source IN ('gas_price', 'gas_storage')
    UNION ALL
    SELECT 'degree_days', path, path IN (SELECT path FROM ${quarantine_reports}) FROM report_files
),
events AS (
    SELECT source, if(path IN ${ledger_paths}, 'skipped', if(rejected, 'rejected', 'accepted')) AS event
    FROM files
    UNION ALL SELECT source, outcome FROM ${loaded_feeds} WHERE source <> 'degree_days'
    UNION ALL SELECT 'degree_days', outcome FROM ${load_degree_days}
)
SELECT
    source,
    count(*) FILTER (event = 'skipped') AS files_skipped,
    count(*) FILTER (event = 'rejected') AS files_rejected,
    count(*) FILTER (event = 'accepted') AS files_accepted,
    count(*) FILTER (event = 'inserted') AS rows_inserted,
    count(*) FILTER (event = 'updated') AS rows_updated,
    count(*) FILTER (event = 'unchanged') AS rows_unchanged,
    count(*) FILTER (event IN ('inserted', 'updated', 'unchanged', 'untouched')) AS rows_after
FROM (VALUES ('gas_price'), ('gas_storage'), ('degree_days')) AS sources (source)
LEFT JOIN events USING (source)
GROUP BY source
