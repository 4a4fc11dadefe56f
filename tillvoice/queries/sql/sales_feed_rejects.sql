SELECT row_id, order_id, product_id, sales, quantity, discount, profit, bad_fields
FROM {{checked_export}}
WHERE bad_fields <> ''
