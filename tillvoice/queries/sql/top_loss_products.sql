SELECT
    region,
    product_id,
    row_number() OVER (PARTITION BY region ORDER BY round(sum(profit), 2), product_id)::INTEGER AS loss_rank,
    round(sum(profit), 2) AS total_profit,
    sum(sales) AS total_sales,
    count(*) AS order_lines,
    count(*) FILTER (profit < 0) AS loss_lines
FROM {{silver_sales}}
WHERE product_id IS NOT NULL AND profit IS NOT NULL
GROUP BY region, product_id
HAVING total_profit < 0
QUALIFY loss_rank <= 10
