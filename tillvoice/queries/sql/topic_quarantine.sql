WITH messages AS {{both_topics}}
SELECT
    feed,
    msg_partition,
    msg_offset,
    msg_timestamp,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
        WHEN body IS NULL THEN 'not_object'
        WHEN feed = 'sales' AND (
            (body ->> 'row_id') IS NOT NULL AND row_id IS NULL
            OR (body ->> 'sales') IS NOT NULL AND sales IS NULL
            OR (body ->> 'quantity') IS NOT NULL AND quantity IS NULL
            OR (body ->> 'discount') IS NOT NULL AND discount IS NULL
            OR (body ->> 'profit') IS NOT NULL AND profit IS NULL
        ) THEN 'wrong_type'
        WHEN NOT list_has_all(json_keys(body), declared_keys) THEN 'missing_key'
    END AS reason,
    octet_length(msg_value)::INTEGER AS value_bytes
FROM {{with_body}}
JOIN {{declared_keys}} USING (feed)
LEFT JOIN {{stream_bronze_sales}} USING (msg_partition, msg_offset)
WHERE reason IS NOT NULL
