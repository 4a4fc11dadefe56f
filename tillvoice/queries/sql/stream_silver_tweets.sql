WITH landed_tweets AS (SELECT *, NULL AS bronze_load_date FROM {{bronze_tweets}})
SELECT * EXCLUDE (bronze_load_date) FROM {{silver_tweets}}
