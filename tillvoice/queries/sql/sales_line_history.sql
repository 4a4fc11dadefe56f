WITH
    all_lines AS (FROM landed_orders UNION ALL BY NAME FROM {{bronze_sales}}),
    states AS (
        -- With its time made part of the key, silver keeps one row for each line and time.
        WITH landed_orders AS (SELECT * REPLACE ({'id': order_id, 'sent': kafka_timestamp} AS order_id) FROM all_lines)
        SELECT
            struct_pack(
                row_id, order_id := order_id.id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
                country, city, state, postal_code, region, product_id, category, sub_category, product_name, sales,
                quantity, discount, profit
            ) AS line,
            kafka_timestamp AS valid_from
        FROM {{silver_sales}}
    ),
    changes AS (
        FROM states
        QUALIFY line IS DISTINCT FROM lag(line) OVER (PARTITION BY line.order_id, line.product_id ORDER BY valid_from)
    )
SELECT
    line.*,
    (row_number() OVER versions)::INTEGER AS version_number,
    valid_from,
    lead(valid_from) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY line.order_id, line.product_id ORDER BY valid_from)
