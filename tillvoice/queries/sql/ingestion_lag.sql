SELECT
    feed,
    date_trunc('month', make_timestamp(epoch_us(kafka_timestamp)))::DATE AS month_start,
    count(*) AS message_count,
    count(lag) AS timed_count,
    count(*) FILTER (lag < 0) AS negative_count,
    list(lag ORDER BY lag)[(count(lag) + 1) // 2] AS median_lag_us,
    list(lag ORDER BY lag)[(99 * count(lag) + 99) // 100] AS p99_lag_us,
    max(lag) AS max_lag_us
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(ingestion_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN epoch_us(kafka_timestamp) - epoch_us(try_cast(ingestion_timestamp AS TIMESTAMP))
        END AS lag
    FROM (
        SELECT 'sales' AS feed, kafka_timestamp, ingestion_timestamp FROM landed_orders
        UNION ALL
        SELECT 'tweets', kafka_timestamp, ingestion_timestamp FROM landed_tweets
    )
)
GROUP BY ALL
