WITH texts AS (FROM landed_tweets)
SELECT tweet_id, text, complaint_category FROM {{with_labels}}
