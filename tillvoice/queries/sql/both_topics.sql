SELECT 'sales' AS feed, * FROM order_topic
UNION ALL
SELECT 'tweets' AS feed, * FROM tweet_topic
