WITH sold_lines AS {{silver_sales}}, heard_tweets AS {{silver_tweets}}
SELECT * FROM {{category_comparison}}
