SELECT
    *,
    year(order_date)::INTEGER AS order_year,
    month(order_date)::INTEGER AS order_month,
    quarter(order_date)::INTEGER AS order_quarter,
    profit / sales * 100 AS profit_margin,
    coalesce(profit > 0, false) AS is_profitable
FROM (
    SELECT * REPLACE (
        try_cast(regexp_extract(order_date, '^(\d{4}-\d\d-\d\d)([T ]|$)', 1) AS DATE) AS order_date,
        try_cast(regexp_extract(ship_date, '^(\d{4}-\d\d-\d\d)([T ]|$)', 1) AS DATE) AS ship_date,
        CASE WHEN isfinite(discount) THEN discount END AS discount,
        CASE WHEN isfinite(profit) THEN profit END AS profit
    )
    FROM (
        SELECT *
        FROM landed_orders
        WHERE isfinite(sales) AND sales > 0
        QUALIFY row_number() OVER (
            PARTITION BY order_id, product_id
            ORDER BY
                kafka_timestamp DESC, row_id DESC, order_date DESC, ship_date DESC, ship_mode DESC,
                customer_id DESC, customer_name DESC, segment DESC, country DESC, city DESC, state DESC,
                postal_code DESC, region DESC, category DESC, sub_category DESC, product_name DESC,
                sales DESC, quantity DESC, discount DESC, profit DESC, ingestion_timestamp DESC,
                bronze_load_date DESC, data_source DESC
        ) = 1
    )
)
