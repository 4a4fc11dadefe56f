WITH
    citing AS (FROM {{silver_tweets}} WHERE product_category <> 'Unknown'),
    placed AS (SELECT order_id, min(region) AS order_region FROM {{silver_sales}} GROUP BY ALL)
SELECT
    product_category,
    home_region AS assumed_region,
    order_region,
    count(*) AS citations,
    count(*) / sum(count(*)) OVER (PARTITION BY product_category) AS share
FROM {{with_citations}}
JOIN placed USING (order_id)
JOIN {{home_regions}} USING (product_category)
WHERE order_region IS NOT NULL
GROUP BY product_category, home_region, order_region
