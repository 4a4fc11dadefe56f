SELECT
    table_name,
    count(kafka_timestamp) AS total_records,
    count(kafka_timestamp) FILTER (any_field IS NULL) AS blank_records,
    min(kafka_timestamp) AS first_message,
    max(kafka_timestamp) AS last_message
FROM (
    SELECT 'sales', kafka_timestamp, coalesce(UNPACK(COLUMNS(* EXCLUDE (kafka_timestamp, data_source))::VARCHAR))
    FROM {{bronze_sales}}
    UNION ALL
    SELECT 'tweets', kafka_timestamp, coalesce(UNPACK(COLUMNS(* EXCLUDE (kafka_timestamp, data_source))))
    FROM {{bronze_tweets}}
) AS loaded(table_name, kafka_timestamp, any_field)
RIGHT JOIN (VALUES ('sales'), ('tweets')) AS names(table_name) USING (table_name)
GROUP BY ALL
