SELECT tweet_id, unnest(strict), strict <> loose AS changed
FROM (
    SELECT
        tweets.tweet_id,
        struct_pack(complaint_category, product_category, sentiment) AS loose,
        struct_pack(
            complaint_category :=
                coalesce(arg_min(rule_label, priority) FILTER (rule_set = 'complaint'), 'General Inquiry'),
            product_category :=
                coalesce(arg_min(rule_label, priority) FILTER (rule_set = 'product'), 'Unknown'),
            sentiment :=
                CASE sign(count(*) FILTER (rule_label = 'Negative') - count(*) FILTER (rule_label = 'Positive'))
                    WHEN 1 THEN 'Negative' WHEN -1 THEN 'Positive' ELSE 'Neutral'
                END
        ) AS strict
    FROM {{silver_tweets}} AS tweets
    LEFT JOIN {{keyword_hits}} AS hits ON tweets.tweet_id IS NOT DISTINCT FROM hits.tweet_id AND whole_word
    GROUP BY tweets.tweet_id, loose
)
