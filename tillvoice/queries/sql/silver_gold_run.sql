SELECT table_name, row_count, sales_total, complaint_total::BIGINT AS complaint_total
FROM (
    SELECT 'silver.sales', count(*), sum(sales), NULL FROM {{silver_sales}}
    UNION ALL
    SELECT 'silver.tweets', count(*), NULL, NULL FROM {{silver_tweets}}
    UNION ALL
    SELECT 'gold.product_complaints', count(*), NULL, sum(total_complaints)
    FROM {{gold_product_complaints}}
    UNION ALL
    SELECT 'gold.regional_analysis', count(*), sum(total_sales), sum(total_complaints)
    FROM {{gold_regional_analysis}}
    UNION ALL
    SELECT 'gold.sales_vs_complaints', count(*), sum(total_sales), sum(total_complaints)
    FROM {{gold_sales_vs_complaints}}
    UNION ALL
    SELECT 'gold.tweets_detail', count(*), NULL, NULL FROM {{gold_tweets_detail}}
) AS totals(table_name, row_count, sales_total, complaint_total)
