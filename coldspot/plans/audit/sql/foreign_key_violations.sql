WITH records AS (
    SELECT DISTINCT obs_id, series_id, period, source, region_key
    FROM observations
    LEFT JOIN series_catalog USING (series_id)
)
SELECT
    obs_id,
    'fk_region' AS constraint_name,
    if(source IS NULL, 'unlisted_series', if(region_key IS NULL, 'no_region', 'unknown_region')) AS reason,
    series_id, period, region_key
FROM records
ANTI JOIN dim_region USING (region_key)
UNION ALL
SELECT
    obs_id,
    'fk_date',
    if(period < DATE '1997-01-10', 'before_calendar', 'after_calendar'),
    series_id, period, region_key
FROM records
WHERE period NOT BETWEEN DATE '1997-01-10' AND DATE '2028-03-27'
