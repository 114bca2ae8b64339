-- The typed fields of the feed element in the column element. Of a repeated name the last counts.
SELECT
    period_json IS NOT NULL AND value_json IS NOT NULL AS complete,
    coalesce(period_json IN ('null', '""') OR value_json IN ('null', '""', '0', '-0', '0.0', '-0.0'), false) AS blank,
    CASE
        WHEN regexp_full_match(period_json, '"\d{4}-\d\d?-\d\d?"') AND NOT starts_with(period_json, '"0000')
        THEN TRY_CAST(trim(period_json, '"') AS DATE)
    END AS date,
    ${exact_number} AS value
FROM (
    SELECT
        list_reverse(json_keys(element)) AS names,
        list_reverse(json_extract(element, '$.*')) AS members,
        members[list_position(names, 'period')]::VARCHAR AS period_json,
        members[list_position(names, 'value')]::VARCHAR AS value_json,
        json_extract_string(value_json, '$') AS number_text
)
