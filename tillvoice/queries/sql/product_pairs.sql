WITH lines AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
    FROM {{silver_sales}}
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS shared_orders,
    a.orders AS orders_a,
    b.orders AS orders_b,
    shared_orders * (SELECT count(DISTINCT order_id) FROM lines) / (orders_a * orders_b) AS lift
FROM lines AS a
JOIN lines AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING shared_orders >= 3
