WITH
    sent_lines AS {{stream_bronze_sales}},
    sent_texts AS {{stream_bronze_tweets}},
    built AS (WITH bronze_lines AS (FROM landed_orders), bronze_texts AS (FROM landed_tweets) FROM {{lake_totals}}),
    first_update AS (
        WITH
            bronze_lines AS (
                FROM landed_orders UNION ALL BY NAME FROM sent_lines
                QUALIFY msg_offset <= max(msg_offset) FILTER (kafka_timestamp < TIMESTAMPTZ '2025-02-01 00:00:00+00')
                    OVER (PARTITION BY msg_partition)
            ),
            bronze_texts AS (
                FROM landed_tweets UNION ALL BY NAME FROM sent_texts
                QUALIFY msg_offset <= max(msg_offset) FILTER (kafka_timestamp < TIMESTAMPTZ '2025-02-01 00:00:00+00')
                    OVER (PARTITION BY msg_partition)
            )
        FROM {{lake_totals}}
    ),
    caught_up AS (
        WITH
            bronze_lines AS (FROM landed_orders UNION ALL BY NAME FROM sent_lines),
            bronze_texts AS (FROM landed_tweets UNION ALL BY NAME FROM sent_texts)
        FROM {{lake_totals}}
    )
SELECT 0 AS run_number, * FROM built
UNION ALL
SELECT 1, * FROM first_update
UNION ALL
SELECT unnest([2, 3]), * FROM caught_up
