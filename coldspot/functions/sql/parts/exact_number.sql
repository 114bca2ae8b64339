-- The column number_text as a measure, or null.
CASE
    WHEN regexp_full_match(trim(number_text, ${white_space}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    THEN TRY_CAST(trim(number_text, ${white_space}) AS DECIMAL(18, 6))
END
