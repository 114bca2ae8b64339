-- The readings of the sound feed files that both dimensions know.
SELECT readings.*, modification_time, path IN ${ledger_paths} AS processed
FROM ${parse_feed_files} AS readings
JOIN feed_files USING (path)
WHERE readings.source IN ('gas_price', 'gas_storage')
    AND region_key IN (SELECT region_key FROM dim_region)
    AND ${date_in_calendar}
