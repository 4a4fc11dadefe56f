SELECT
    product_category,
    count(*) FILTER (complaint_category = 'Shipping Issue') AS shipping_issue,
    count(*) FILTER (complaint_category = 'Product Defect') AS product_defect,
    count(*) FILTER (complaint_category = 'Customer Service') AS customer_service,
    count(*) FILTER (complaint_category = 'Payment Issue') AS payment_issue,
    count(*) FILTER (complaint_category = 'General Inquiry') AS general_inquiry
FROM {{silver_tweets}}
WHERE product_category <> 'Unknown'
GROUP BY ALL
