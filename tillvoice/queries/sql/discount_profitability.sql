SELECT
    category,
    sub_category,
    CASE
        WHEN discount > 0.4 THEN 'high'
        WHEN discount > 0.2 THEN 'medium'
        WHEN discount > 0 THEN 'low'
        WHEN discount <= 0 THEN 'none'
        ELSE 'unknown'
    END AS discount_band,
    count(*) AS order_lines,
    sum(sales) AS total_sales,
    sum(profit) AS total_profit,
    avg(profit_margin) AS avg_profit_margin,
    avg(is_profitable::INTEGER) AS profitable_share
FROM {{silver_sales}}
GROUP BY ALL
