-- The feed files with their elements, which are null unless the content is an array of objects.
SELECT
    * EXCLUDE (members),
    CASE WHEN list_has_all(['OBJECT'], [json_type(member) FOR member IN members]) THEN members END AS elements
FROM (
    SELECT
        * EXCLUDE (document),
        CASE
            WHEN NOT ${is_strict_json} THEN NULL
            WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
        END AS members
    FROM (SELECT * RENAME (content AS document) FROM feed_files)
)
