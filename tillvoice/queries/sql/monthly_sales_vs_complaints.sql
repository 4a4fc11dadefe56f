SELECT
    category,
    date_trunc('month', day)::DATE AS month_start,
    count(sales) AS order_lines,
    count(DISTINCT order_id) AS distinct_orders,
    coalesce(sum(sales), 0) AS total_sales,
    count(sentiment) AS total_complaints,
    count(*) FILTER (sentiment = 'Negative') AS negative_complaints,
    if(order_lines = 0, 0, total_complaints / order_lines * 100) AS complaint_rate
FROM (
    SELECT category, order_date AS day, order_id, sales FROM {{silver_sales}}
    UNION ALL BY NAME
    SELECT product_category AS category, created_day AS day, sentiment
    FROM {{timed_tweets}}
    WHERE product_category <> 'Unknown'
)
WHERE day IS NOT NULL
GROUP BY category, month_start
