WITH texts AS (FROM landed_tweets)
SELECT tweet_id, text, product_category FROM {{with_labels}}
