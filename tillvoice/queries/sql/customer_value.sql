WITH lines AS {{silver_sales}}
SELECT
    customer_id,
    count(*) AS order_lines,
    count(DISTINCT order_id) AS distinct_orders,
    round(sum(sales), 2) AS total_sales,
    sum(profit) AS total_profit,
    min(order_date) AS first_order,
    max(order_date) AS last_order,
    ((SELECT max(order_date) FROM lines) - last_order)::INTEGER AS days_since_order,
    rank() OVER (ORDER BY total_sales DESC) AS sales_rank
FROM lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
