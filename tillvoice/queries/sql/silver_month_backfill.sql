WITH
    complete AS {{silver_sales}},
    early_rows AS (FROM landed_orders WHERE kafka_timestamp < TIMESTAMPTZ '2024-10-08 00:00:00+00'),
    first_stored AS (WITH landed_orders AS (FROM early_rows) FROM {{silver_sales}})
SELECT order_year, order_month, rebuilt, count(*) AS line_count, sum(sales) AS total_sales
FROM (SELECT *, true AS rebuilt FROM complete UNION ALL SELECT *, false FROM first_stored)
WHERE rebuilt = coalesce(order_year = 2024 AND order_month >= 10, false)
GROUP BY ALL
