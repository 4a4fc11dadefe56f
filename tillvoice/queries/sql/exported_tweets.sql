-- One labelled and timed row per tweet of the support export.
WITH
    texts AS (
        SELECT *
        FROM tweet_export
        QUALIFY row_number() OVER (
            PARTITION BY tweet_id
            ORDER BY
                author_id DESC, inbound DESC, created_at DESC, text DESC, response_tweet_id DESC,
                in_response_to_tweet_id DESC
        ) = 1
    ),
    stamped AS {{with_labels}}
SELECT
    tweet_id, in_response_to_tweet_id AS parent_id, author_id, inbound, created_time, complaint_category,
    product_category, sentiment, coalesce(inbound AND product_category <> 'Unknown', false) AS names_product
FROM {{with_created_time}}
