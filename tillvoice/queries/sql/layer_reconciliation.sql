WITH kept_sales AS {{silver_sales}}, kept_tweets AS {{silver_tweets}}
SELECT 'sales' AS feed, 'no_amount' AS outcome, count(*) AS row_count
FROM landed_orders WHERE sales IS NULL OR NOT isfinite(sales)
UNION ALL
SELECT 'sales', 'not_positive', count(*) FROM landed_orders WHERE isfinite(sales) AND sales <= 0
UNION ALL
SELECT 'sales', 'duplicate', count(*) - count(DISTINCT (order_id, product_id))
FROM landed_orders WHERE isfinite(sales) AND sales > 0
UNION ALL
SELECT 'sales', 'kept', count(*) FROM kept_sales
UNION ALL
SELECT 'tweets', 'no_text', count(*) FROM landed_tweets WHERE text IS NULL
UNION ALL
SELECT 'tweets', 'too_short', count(*) FROM landed_tweets WHERE length(text) <= 10
UNION ALL
SELECT 'tweets', 'duplicate', count(*) - count(DISTINCT [tweet_id]) FROM landed_tweets WHERE length(text) > 10
UNION ALL
SELECT 'tweets', 'kept_unknown_product', count(*) FROM kept_tweets WHERE product_category = 'Unknown'
UNION ALL
SELECT 'tweets', 'kept', count(*) FROM kept_tweets WHERE product_category <> 'Unknown'
