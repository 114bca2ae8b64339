SELECT DISTINCT *, period AS date, (published_at, obs_id) AS publication
FROM observations
WHERE period IS NOT NULL AND value IS NOT NULL
