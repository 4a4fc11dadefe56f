WITH
    lines AS {{silver_sales}},
    citing AS (FROM {{timed_tweets}} WHERE created_day IS NOT NULL),
    complaints AS (
        SELECT DISTINCT tweet_id, customer_id, created_day, complaint_category, sentiment
        FROM {{with_citations}} JOIN lines USING (order_id)
        WHERE customer_id IS NOT NULL
    ),
    orders AS (
        SELECT customer_id, min(order_date) AS ordered, sum(sales) AS sales
        FROM lines
        WHERE order_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY customer_id, order_id
    )
SELECT
    tweet_id,
    customer_id,
    created_day,
    complaint_category,
    sentiment,
    count(*) FILTER (ordered - created_day BETWEEN -89 AND 0) AS orders_before,
    coalesce(sum(sales) FILTER (ordered - created_day BETWEEN -89 AND 0), 0) AS sales_before,
    count(*) FILTER (ordered - created_day BETWEEN 1 AND 90) AS orders_after,
    coalesce(sum(sales) FILTER (ordered - created_day BETWEEN 1 AND 90), 0) AS sales_after,
    (min(ordered - created_day) FILTER (ordered > created_day))::INTEGER AS days_to_next_order,
    coalesce((SELECT max(order_date) FROM lines) - created_day >= 90, false) AS fully_observed
FROM complaints LEFT JOIN orders USING (customer_id)
GROUP BY tweet_id, customer_id, created_day, complaint_category, sentiment
