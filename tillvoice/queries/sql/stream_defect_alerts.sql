WITH texts AS (FROM {{bronze_tweets}} WHERE length(text) > 10 AND tweet_id IS NOT NULL)
SELECT DISTINCT tweet_id, text, product_category
FROM {{with_labels}}
WHERE complaint_category = 'Product Defect' AND sentiment = 'Negative'
