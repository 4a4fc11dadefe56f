WITH citing AS {{silver_tweets}}
SELECT
    product_id,
    count(DISTINCT order_id) AS all_orders,
    count(DISTINCT order_id) FILTER (sentiment IS NOT NULL) AS cited_orders,
    count(DISTINCT order_id) FILTER (sentiment = 'Negative') AS negative_orders,
    count(DISTINCT order_id) FILTER (complaint_category = 'Product Defect') AS defect_orders,
    cited_orders / all_orders * 100 AS cited_per_100_orders
FROM {{silver_sales}}
LEFT JOIN {{with_citations}} USING (order_id)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_id
