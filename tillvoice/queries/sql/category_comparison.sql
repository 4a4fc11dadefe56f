-- The sales of `sold_lines` against the complaints of `heard_tweets`, by category.
SELECT
    *,
    total_complaints / order_count * 100 AS complaint_rate,
    total_profit / order_count AS profit_per_order
FROM (
    SELECT
        sold.*,
        count(product_category) AS total_complaints,
        count(DISTINCT author_id) AS complaint_customers,
        count(*) FILTER (sentiment = 'Negative') AS negative_complaints,
        count(*) FILTER (complaint_category = 'Product Defect') AS defect_complaints
    FROM (
        SELECT
            category, sum(sales) AS total_sales, sum(profit) AS total_profit, count(*) AS order_count,
            avg(discount) AS avg_discount, count(DISTINCT customer_id) AS unique_customers
        FROM sold_lines
        GROUP BY ALL
    ) AS sold
    LEFT JOIN heard_tweets ON category = product_category AND product_category <> 'Unknown'
    GROUP BY ALL
)
