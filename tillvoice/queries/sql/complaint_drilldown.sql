SELECT
    product_category,
    complaint_category,
    sentiment,
    row_number() OVER (cell ORDER BY created_time DESC NULLS LAST, tweet_id NULLS LAST)::INTEGER AS recency_rank,
    tweet_id,
    text,
    created_time,
    count(*) OVER cell AS group_tweets
FROM {{timed_tweets}}
WINDOW cell AS (PARTITION BY product_category, complaint_category, sentiment)
QUALIFY recency_rank <= 20
