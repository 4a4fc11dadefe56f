WITH
    order_cells AS (
        SELECT COLUMNS(* EXCLUDE (ingestion_timestamp, kafka_timestamp, bronze_load_date, data_source))::VARCHAR
        FROM (
            SELECT * REPLACE (
                if(sales = 0, 0, sales) AS sales,
                if(discount = 0, 0, discount) AS discount,
                if(profit = 0, 0, profit) AS profit
            )
            FROM landed_orders
        )
    ),
    tweet_cells AS (
        SELECT * EXCLUDE (ingestion_timestamp, kafka_timestamp, bronze_load_date, data_source) FROM landed_tweets
    )
SELECT
    feed,
    column_name,
    count(cells.feed) AS row_count,
    count(cells.feed) - count(cell) AS null_count,
    count(*) FILTER (cell = if(column_name IN ('sales', 'discount', 'profit'), 'NaN'::DOUBLE::VARCHAR, 'nan'))
        AS nan_count,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
    count(DISTINCT cell) AS distinct_count
FROM (
    SELECT 'sales' AS feed, * FROM order_cells UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tweets', * FROM tweet_cells UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
) AS cells
RIGHT JOIN (SELECT feed, unnest(declared_keys[:-2]) AS column_name FROM {{declared_keys}}) USING (feed, column_name)
GROUP BY ALL
