WITH texts AS (
    SELECT *
    FROM landed_tweets
    WHERE length(text) > 10
    QUALIFY row_number() OVER (
        PARTITION BY tweet_id
        ORDER BY
            kafka_timestamp DESC, author_id DESC, text DESC, response_tweet_id DESC,
            in_response_to_tweet_id DESC, created_at DESC, ingestion_timestamp DESC, bronze_load_date DESC,
            data_source DESC
    ) = 1
)
SELECT
    * EXCLUDE (lowered, negative_list, positive_list, negative_words, positive_words),
    length(text)::INTEGER AS text_length,
    len(string_split(text, ' '))::INTEGER AS word_count,
    try_cast(regexp_extract(created_at, '^(\d{4}-\d\d-\d\d)([T ]|$)', 1) AS DATE) AS created_date
FROM {{with_labels}}
