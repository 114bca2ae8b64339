-- Whether the column document is JSON, without the trailing commas and special numbers that DuckDB lets pass.
coalesce(
    json_valid(document)
    AND NOT regexp_matches(regexp_replace(document, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'),
    false
)
