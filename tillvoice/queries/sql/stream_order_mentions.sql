WITH texts AS {{stream_bronze_tweets}}, citing AS {{with_labels}}
SELECT
    tweet.msg_partition AS tweet_partition,
    tweet.msg_offset AS tweet_offset,
    line.msg_partition AS order_partition,
    line.msg_offset AS order_offset,
    tweet_id, order_id, product_id, sales, complaint_category
FROM {{with_citations}} AS tweet
JOIN {{stream_bronze_sales}} AS line USING (order_id)
WHERE isfinite(sales)
    AND sales > 0
    AND epoch(tweet.kafka_timestamp) - epoch(line.kafka_timestamp) BETWEEN 0 AND 168 * 3600
