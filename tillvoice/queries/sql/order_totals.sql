SELECT *, (last_ship_date - order_date)::INTEGER AS days_to_ship
FROM (
    SELECT
        order_id,
        count(*) AS order_lines,
        count(DISTINCT category) AS category_count,
        sum(sales) AS total_sales,
        sum(profit) AS total_profit,
        sum(quantity)::BIGINT AS total_quantity,
        sum(profit) / sum(sales) FILTER (profit IS NOT NULL) * 100 AS order_margin,
        min(order_date) AS order_date,
        max(ship_date) AS last_ship_date
    FROM {{silver_sales}}
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
