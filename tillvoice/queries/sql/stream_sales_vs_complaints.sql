WITH sold_lines AS {{stream_silver_sales}}, heard_tweets AS {{stream_silver_tweets}}
SELECT * FROM {{category_comparison}}
