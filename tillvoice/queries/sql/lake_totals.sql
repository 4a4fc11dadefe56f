WITH landed_orders AS (FROM bronze_lines), landed_tweets AS (FROM bronze_texts)
FROM {{silver_gold_run}}
UNION ALL
SELECT 'bronze.sales', count(*), NULL, NULL FROM bronze_lines
UNION ALL
SELECT 'bronze.tweets', count(*), NULL, NULL FROM bronze_texts
