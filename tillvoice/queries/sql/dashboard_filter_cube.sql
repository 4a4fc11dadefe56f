SELECT
    grouping(region, category, segment, order_year)::INTEGER AS rolled_up,
    region, category, segment, order_year,
    count(*) AS order_lines,
    sum(sales) AS total_sales,
    sum(profit) AS total_profit,
    count(DISTINCT customer_id) AS unique_customers
FROM {{silver_sales}}
GROUP BY CUBE (region, category, segment, order_year)
HAVING order_lines > 0
