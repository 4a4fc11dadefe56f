SELECT
    tweet_id,
    product_category AS own_category,
    coalesce(source.product, own_category) AS product_category,
    if(names_product, tweet_id, source.id) AS source_tweet_id,
    if(names_product, 0, depth - source.depth) AS hops
FROM {{threaded_tweets}}
WHERE inbound
