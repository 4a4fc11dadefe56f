SELECT * EXCLUDE (msg_partition, msg_offset) REPLACE (NULL::VARCHAR AS postal_code)
FROM {{stream_bronze_sales}}
JOIN (
    WITH messages AS (FROM order_topic)
    SELECT msg_partition, msg_offset, body ->> 'sales_channel' AS sales_channel FROM {{with_body}}
) USING (msg_partition, msg_offset)
