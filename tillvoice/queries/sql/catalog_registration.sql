WITH
    product_complaints AS {{gold_product_complaints}},
    regional_analysis AS {{gold_regional_analysis}},
    sales_vs_complaints AS {{gold_sales_vs_complaints}},
    tweets_detail AS {{gold_tweets_detail}}
SELECT
    table_name,
    column_name,
    place::INTEGER AS column_position,
    replace(lower(column_type), 'varchar', 'string') AS data_type,
    table_rows
FROM (
    SELECT 'product_complaints', (SELECT count(*) FROM product_complaints), row_number() OVER (), *
    FROM (DESCRIBE FROM product_complaints)
    UNION ALL
    SELECT 'regional_analysis', (SELECT count(*) FROM regional_analysis), row_number() OVER (), *
    FROM (DESCRIBE FROM regional_analysis)
    UNION ALL
    SELECT 'sales_vs_complaints', (SELECT count(*) FROM sales_vs_complaints), row_number() OVER (), *
    FROM (DESCRIBE FROM sales_vs_complaints)
    UNION ALL
    SELECT 'tweets_detail', (SELECT count(*) FROM tweets_detail), row_number() OVER (), *
    FROM (DESCRIBE FROM tweets_detail)
) AS described(table_name, table_rows, place)
