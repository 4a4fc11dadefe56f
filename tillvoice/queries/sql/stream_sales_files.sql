WITH order_export AS {{sales_csv_scan}}
SELECT
    file_id,
    count(*) FILTER (bad_fields = '') AS sent_rows,
    count(*) FILTER (bad_fields <> '') AS rejected_rows,
    sum(nullif(try_cast(sales AS DOUBLE), 'NaN')) FILTER (bad_fields = '') AS sent_sales
FROM {{checked_export}}
GROUP BY file_id
