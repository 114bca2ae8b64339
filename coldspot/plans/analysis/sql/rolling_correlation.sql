WITH samples AS ${draw_weeks}
SELECT
    latest.region_key,
    latest.date,
    count(*)::INT AS pairs,
    nullif(corr(past.degree_days, past.draw), 'NaN') AS correlation
FROM samples AS latest
JOIN samples AS past ON past.region_key = latest.region_key AND past.date BETWEEN latest.date - 357 AND latest.date
GROUP BY latest.region_key, latest.date
HAVING pairs >= 26
