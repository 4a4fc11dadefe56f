WITH stamped AS {{silver_tweets}}
SELECT * FROM {{with_created_time}}
