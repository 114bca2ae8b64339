-- What each sound report says of each region of its archive, and whether a fact can take it.
SELECT
    path, modification_time, region_key, date, degree_days,
    TRY_CAST(weighted_mean AS DECIMAL(6, 2)) AS exact_mean,
    path IN ${ledger_paths} AS processed,
    exact_mean IS NOT NULL AND region_key IN (SELECT region_key FROM dim_region) AND ${date_in_calendar} AS loadable
FROM ${weighted_degree_days}
JOIN report_files USING (path)
