WITH
    earlier AS {{gold_product_complaints}},
    all_tweets AS (FROM landed_tweets UNION ALL BY NAME FROM {{bronze_tweets}}),
    later AS (WITH landed_tweets AS (FROM all_tweets) FROM {{gold_product_complaints}})
SELECT
    product_category,
    complaint_category,
    coalesce(earlier.total_complaints, 0) AS complaints_before,
    coalesce(later.total_complaints, 0) AS complaints_after,
    coalesce(earlier.unique_customers, 0) AS customers_before,
    coalesce(later.unique_customers, 0) AS customers_after
FROM earlier
FULL JOIN later USING (product_category, complaint_category)
