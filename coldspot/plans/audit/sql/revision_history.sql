WITH marked AS (
    SELECT *, [value] IS DISTINCT FROM lag([value]) OVER history AS starts
    FROM (SELECT DISTINCT * FROM observations WHERE period IS NOT NULL)
    WINDOW history AS (PARTITION BY series_id, period ORDER BY published_at, obs_id)
),
numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY series_id, period ORDER BY published_at, obs_id)::INT AS version_no
    FROM marked
)
SELECT
    series_id, period, version_no, value,
    min(published_at) AS valid_from,
    lead(min(published_at)) OVER (PARTITION BY series_id, period ORDER BY version_no) AS valid_to,
    count(*) AS records
FROM numbered
GROUP BY series_id, period, version_no, value
