WITH landed_orders AS (SELECT *, NULL AS bronze_load_date FROM {{bronze_sales}})
SELECT * EXCLUDE (bronze_load_date) FROM {{silver_sales}}
