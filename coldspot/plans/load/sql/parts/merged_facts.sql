-- The facts after an upsert of the rows in incoming.
SELECT
    source, region_key, date,
    coalesce(incoming.value, stored.value) AS value,
    stored.value AS old_value,
    CASE
        WHEN incoming.date IS NULL THEN 'untouched'
        WHEN stored.date IS NULL THEN 'inserted'
        WHEN stored.value = incoming.value THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM ${all_facts} AS stored
FULL JOIN incoming USING (source, region_key, date)
