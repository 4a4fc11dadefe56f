WITH
    texts AS (FROM {{bronze_tweets}} WHERE length(text) > 10 AND author_id IS NOT NULL),
    paced AS (
        SELECT
            *,
            epoch_us(kafka_timestamp)
                - lag(epoch_us(kafka_timestamp)) OVER (PARTITION BY author_id ORDER BY kafka_timestamp) AS pause
        FROM {{with_labels}}
    ),
    numbered AS (
        SELECT
            *,
            count(*) FILTER (pause > 1800 * 1000000) OVER (PARTITION BY author_id ORDER BY kafka_timestamp)
                AS burst
        FROM paced
    )
SELECT
    author_id,
    min(kafka_timestamp) AS first_time,
    max(kafka_timestamp) AS last_time,
    count(*) AS message_count,
    count(*) FILTER (sentiment = 'Negative') AS negative_count
FROM numbered
GROUP BY author_id, burst
