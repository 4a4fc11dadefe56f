SELECT 'sales' AS feed, [
    'row_id', 'order_id', 'order_date', 'ship_date', 'ship_mode', 'customer_id', 'customer_name', 'segment',
    'country', 'city', 'state', 'postal_code', 'region', 'product_id', 'category', 'sub_category',
    'product_name', 'sales', 'quantity', 'discount', 'profit', 'ingestion_timestamp'
] AS declared_keys
UNION ALL
SELECT 'tweets', [
    'tweet_id', 'author_id', 'text', 'response_tweet_id', 'in_response_to_tweet_id', 'created_at',
    'ingestion_timestamp'
]
