WITH texts AS (FROM {{bronze_tweets}} WHERE length(text) > 10)
SELECT
    to_timestamp((floor(epoch(kafka_timestamp) / 900) - quarters_back) * 900) AS window_start,
    complaint_category,
    count(*) AS message_count,
    count(*) FILTER (sentiment = 'Negative') AS negative_count
FROM {{with_labels}}, range(4) AS slides(quarters_back)
GROUP BY ALL
