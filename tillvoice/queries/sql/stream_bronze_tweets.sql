-- The decoded tweet topic, with each message's position.
WITH messages AS (FROM tweet_topic)
SELECT
    msg_partition,
    msg_offset,
    body ->> 'tweet_id' AS tweet_id,
    body ->> 'author_id' AS author_id,
    body ->> 'text' AS text,
    body ->> 'response_tweet_id' AS response_tweet_id,
    body ->> 'in_response_to_tweet_id' AS in_response_to_tweet_id,
    body ->> 'created_at' AS created_at,
    body ->> 'ingestion_timestamp' AS ingestion_timestamp,
    msg_timestamp AS kafka_timestamp,
    'kafka_tweets' AS data_source
FROM {{with_body}}
