WITH
    early_lines AS (FROM landed_orders WHERE kafka_timestamp < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
    early_texts AS (FROM landed_tweets WHERE kafka_timestamp < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
    all_lines AS (FROM landed_orders UNION ALL BY NAME FROM {{bronze_sales}}),
    all_texts AS (FROM landed_tweets UNION ALL BY NAME FROM {{bronze_tweets}})
SELECT 'built' AS stage, *
FROM (WITH landed_orders AS (FROM early_lines), landed_tweets AS (FROM early_texts) FROM {{gold_sales_vs_complaints}})
UNION ALL
SELECT 'rebuilt', * FROM {{gold_sales_vs_complaints}}
UNION ALL
SELECT 'streamed', *
FROM (WITH landed_orders AS (FROM all_lines), landed_tweets AS (FROM all_texts) FROM {{gold_sales_vs_complaints}})
