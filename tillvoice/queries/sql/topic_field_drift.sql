WITH messages AS {{both_topics}}
SELECT
    feed,
    field_name,
    CASE json_type(body, '$."' || field_name || '"')
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        ELSE 'number'
    END AS value_kind,
    count(*) AS message_count,
    min(msg_timestamp) AS first_seen,
    max(msg_timestamp) AS last_seen,
    list_contains(declared_keys, field_name) AS declared
FROM {{with_body}}
JOIN {{declared_keys}} USING (feed),
    unnest(list_distinct(json_keys(body))) AS found(field_name)
GROUP BY ALL
