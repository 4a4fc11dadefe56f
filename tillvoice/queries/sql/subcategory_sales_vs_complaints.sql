SELECT
    sold.*,
    count(rule_label) AS total_complaints,
    count(*) FILTER (sentiment = 'Negative') AS negative_complaints,
    count(*) FILTER (complaint_category = 'Product Defect') AS defect_complaints,
    if(distinct_orders = 0, 0, total_complaints / distinct_orders * 100) AS complaints_per_100_orders
FROM (
    SELECT
        sub_category, sum(sales) AS total_sales, count(*) AS order_lines,
        count(DISTINCT order_id) AS distinct_orders
    FROM {{silver_sales}}
    GROUP BY ALL
) AS sold
LEFT JOIN (
    {{rule_table_labels}} AS labels
    JOIN {{silver_tweets}} AS tweets
        ON labels.tweet_id IS NOT DISTINCT FROM tweets.tweet_id AND rule_set = 'sub_category'
) ON sub_category = rule_label
GROUP BY sub_category, total_sales, order_lines, distinct_orders
