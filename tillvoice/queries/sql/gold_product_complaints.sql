SELECT
    product_category,
    complaint_category,
    count(*) AS total_complaints,
    count(DISTINCT author_id) AS unique_customers
FROM {{silver_tweets}}
WHERE product_category <> 'Unknown'
GROUP BY ALL
