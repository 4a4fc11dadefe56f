-- The rows of `messages` with their value as JSON; null unless it is one whole object. DuckDB would also
-- take a bare Infinity for a number.
SELECT
    * EXCLUDE (raw),
    CASE
        WHEN contains(regexp_replace(raw, '"(?:[^"\\]|\\.)*"', '', 'g'), 'Infinity') THEN NULL
        WHEN json_valid(raw) AND regexp_matches(raw, '^\s*\{') THEN raw::JSON
    END AS body
FROM (SELECT *, try(decode(msg_value)) AS raw FROM messages)
