SELECT
    'customer-tweets' AS topic,
    tweet_id::VARCHAR AS tweet_id,
    nullif(author_id, '') AS author_id,
    nullif(text, '') AS text,
    nullif(response_tweet_id, '') AS response_tweet_id,
    in_response_to_tweet_id::VARCHAR AS in_response_to_tweet_id,
    nullif(created_at, '') AS created_at
FROM tweet_export
WHERE inbound
