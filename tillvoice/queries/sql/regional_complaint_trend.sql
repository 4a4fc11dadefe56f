SELECT
    heard.*,
    coalesce(lines, 0) AS order_lines,
    coalesce(total_complaints / lines * 100, 0) AS complaint_rate
FROM (
    SELECT
        coalesce(rule_label, home_region) AS region,
        product_category,
        date_trunc('quarter', created_day)::DATE AS quarter_start,
        count(*) AS total_complaints,
        count(rule_label) AS placed_complaints,
        count(DISTINCT author_id) AS unique_complainers
    FROM {{timed_tweets}} AS tweets
    JOIN {{home_regions}} USING (product_category)
    LEFT JOIN {{rule_table_labels}} AS places
        ON tweets.tweet_id IS NOT DISTINCT FROM places.tweet_id AND rule_set = 'region'
    WHERE product_category <> 'Unknown' AND created_day IS NOT NULL
    GROUP BY ALL
) AS heard
LEFT JOIN (
    SELECT
        region, category AS product_category, date_trunc('quarter', order_date)::DATE AS quarter_start,
        count(*) AS lines
    FROM {{silver_sales}}
    GROUP BY ALL
) USING (region, product_category, quarter_start)
