SELECT
    order_id, product_id, order_date, order_year, order_month, sales, quantity, profit, profit_margin,
    kafka_timestamp,
    CASE WHEN was_stored THEN 'kept' WHEN count(*) OVER line = 1 THEN 'inserted' ELSE 'updated' END
        AS merge_action
FROM (
    SELECT *, true AS was_stored FROM {{silver_sales}}
    UNION ALL BY NAME
    SELECT *, false AS was_stored FROM {{stream_silver_sales}}
)
WINDOW line AS (PARTITION BY order_id, product_id)
QUALIFY row_number() OVER (line ORDER BY kafka_timestamp DESC, was_stored DESC) = 1
