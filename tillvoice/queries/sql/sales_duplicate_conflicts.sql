SELECT
    kept.order_id,
    kept.product_id,
    count(*) AS copies,
    count(DISTINCT landed.row_id) AS source_lines,
    count(DISTINCT (landed.sales, landed.quantity, landed.discount, landed.profit)) > 1 AS amounts_differ,
    kept.sales AS kept_sales,
    sum(landed.sales) - kept.sales AS dropped_sales,
    min(landed.kafka_timestamp) AS first_seen,
    max(landed.kafka_timestamp) AS last_seen
FROM landed_orders AS landed
JOIN {{silver_sales}} AS kept
    ON landed.order_id IS NOT DISTINCT FROM kept.order_id
    AND landed.product_id IS NOT DISTINCT FROM kept.product_id
WHERE isfinite(landed.sales) AND landed.sales > 0
GROUP BY kept.order_id, kept.product_id, kept.sales
HAVING copies > 1
