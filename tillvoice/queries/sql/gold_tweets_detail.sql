SELECT tweet_id, text, complaint_category, product_category, sentiment, created_at FROM {{silver_tweets}}
