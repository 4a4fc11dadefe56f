WITH texts AS (FROM landed_tweets)
SELECT tweet_id, text, negative_words, positive_words, sentiment FROM {{with_labels}}
