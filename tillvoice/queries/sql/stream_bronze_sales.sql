-- A quoted number keeps its quotes when JSON is cast to text, and so fails the cast to a number.
WITH messages AS (FROM order_topic)
SELECT
    msg_partition,
    msg_offset,
    try_cast(regexp_extract((body -> 'row_id')::VARCHAR, '^-?\d+$') AS BIGINT) AS row_id,
    body ->> 'order_id' AS order_id,
    body ->> 'order_date' AS order_date,
    body ->> 'ship_date' AS ship_date,
    body ->> 'ship_mode' AS ship_mode,
    body ->> 'customer_id' AS customer_id,
    body ->> 'customer_name' AS customer_name,
    body ->> 'segment' AS segment,
    body ->> 'country' AS country,
    body ->> 'city' AS city,
    body ->> 'state' AS state,
    body ->> 'postal_code' AS postal_code,
    body ->> 'region' AS region,
    body ->> 'product_id' AS product_id,
    body ->> 'category' AS category,
    body ->> 'sub_category' AS sub_category,
    body ->> 'product_name' AS product_name,
    try_cast((body -> 'sales')::VARCHAR AS DOUBLE) AS sales,
    try_cast(regexp_extract((body -> 'quantity')::VARCHAR, '^-?\d+$') AS INTEGER) AS quantity,
    try_cast((body -> 'discount')::VARCHAR AS DOUBLE) AS discount,
    try_cast((body -> 'profit')::VARCHAR AS DOUBLE) AS profit,
    body ->> 'ingestion_timestamp' AS ingestion_timestamp,
    msg_timestamp AS kafka_timestamp,
    'kafka_superstore' AS data_source
FROM {{with_body}}
