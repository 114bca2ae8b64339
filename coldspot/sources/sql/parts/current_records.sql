SELECT * FROM observations
WHERE period IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, period ORDER BY published_at DESC, obs_id DESC) = 1
