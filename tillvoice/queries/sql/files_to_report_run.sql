WITH
    arrivals AS (
        SELECT
            file_id, arrived_at AS kafka_timestamp, NULL AS ingestion_timestamp, NULL AS bronze_load_date,
            NULL AS data_source
        FROM csv_drops
    ),
    order_export AS (FROM {{sales_csv_scan}} JOIN arrivals USING (file_id)),
    landed_orders AS {{sales_feed_publish}},
    landed_tweets AS (FROM {{tweet_csv_scan}} JOIN arrivals USING (file_id) WHERE lower(inbound) = 'true')
SELECT * FROM {{gold_sales_vs_complaints}}
