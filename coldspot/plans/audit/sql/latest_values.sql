SELECT
    series_id,
    period,
    last(obs_id ORDER BY published_at, obs_id) AS obs_id,
    max(published_at) AS published_at,
    last(value ORDER BY published_at, obs_id) AS value,
    last(value ORDER BY published_at, obs_id) FILTER (value IS NOT NULL) AS last_known_value,
    count(DISTINCT obs_id) AS records
FROM observations
WHERE period IS NOT NULL
GROUP BY series_id, period
