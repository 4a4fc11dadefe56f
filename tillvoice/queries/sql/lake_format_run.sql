WITH
    bronze_lines AS (SELECT *, NULL AS bronze_load_date FROM {{bronze_sales}}),
    bronze_texts AS (SELECT *, NULL AS bronze_load_date FROM {{bronze_tweets}}),
    widths(table_name, column_count) AS (
        VALUES
            ('bronze.sales', 25), ('bronze.tweets', 10), ('silver.sales', 31), ('silver.tweets', 17),
            ('gold.product_complaints', 4), ('gold.regional_analysis', 9), ('gold.sales_vs_complaints', 12),
            ('gold.tweets_detail', 6)
    )
SELECT unnest(['parquet', 'orc']) AS table_format, * FROM widths JOIN {{lake_totals}} USING (table_name)
