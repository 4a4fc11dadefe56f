SELECT
    sold.*,
    coalesce(complaint_category, 'No Complaints') AS complaint_category,
    count(complaint_category) AS total_complaints,
    count(DISTINCT author_id) AS unique_complainers
FROM (
    SELECT
        region, category, sum(sales) AS total_sales, sum(profit) AS total_profit, count(*) AS total_orders,
        avg(profit_margin) AS avg_profit_margin
    FROM {{silver_sales}}
    GROUP BY ALL
) AS sold
LEFT JOIN (FROM {{silver_tweets}} JOIN {{home_regions}} USING (product_category))
    ON region = home_region AND category = product_category
GROUP BY ALL
