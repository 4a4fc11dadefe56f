WITH
    sold_lines AS (
        FROM {{silver_sales}}
        WHERE region IN ('West', 'Central')
            AND category IN ('Furniture', 'Office Supplies')
            AND order_date BETWEEN '2024-02-15' AND '2024-08-14'
    ),
    heard_tweets AS (
        FROM {{timed_tweets}} JOIN {{home_regions}} USING (product_category)
        WHERE home_region IN ('West', 'Central')
            AND product_category IN ('Furniture', 'Office Supplies')
            AND created_day BETWEEN '2024-02-15' AND '2024-08-14'
    )
SELECT * FROM {{category_comparison}}
