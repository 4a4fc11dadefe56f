SELECT
    task,
    judged_label,
    rule_label,
    count(*) AS tweet_count,
    count(*) / sum(count(*)) OVER (PARTITION BY task, judged_label) AS share_of_judged,
    count(*) / sum(count(*)) OVER (PARTITION BY task, rule_label) AS share_of_ruled
FROM (
    SELECT
        unnest(['complaint', 'product', 'sentiment']) AS task,
        unnest([judged_complaint, judged_product, judged_sentiment]) AS judged_label,
        unnest([complaint_category, product_category, sentiment]) AS rule_label
    FROM {{silver_tweets}}
    JOIN tweet_reviews USING (tweet_id)
    WHERE review_id IN (SELECT max(review_id) FROM tweet_reviews GROUP BY tweet_id)
)
WHERE judged_label IS NOT NULL
GROUP BY task, judged_label, rule_label
