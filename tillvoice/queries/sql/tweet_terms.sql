-- One row per silver tweet and distinct term in it.
SELECT DISTINCT tweet_id, complaint_category, product_category, sentiment, term
FROM (WITH texts AS {{silver_tweets}} FROM {{with_lowered}}),
    unnest(regexp_extract_all(lowered, '@?\p{L}+')) AS runs(term)
WHERE term NOT LIKE '@%' AND length(term) >= 3
