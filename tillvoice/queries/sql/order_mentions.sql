WITH citing AS {{timed_tweets}}
SELECT
    tweet_id,
    order_id,
    complaint_category,
    sentiment,
    coalesce(order_lines, 0) AS order_lines,
    total_sales AS order_sales,
    order_date,
    (created_day - order_date)::INTEGER AS days_after_order
FROM {{with_citations}}
LEFT JOIN {{order_totals}} USING (order_id)
