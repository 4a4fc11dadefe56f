SELECT
    coalesce(sum(total_sales), 0) AS total_sales,
    coalesce(sum(total_complaints), 0)::BIGINT AS total_complaints,
    avg(complaint_rate) AS avg_complaint_rate
FROM {{gold_sales_vs_complaints}}
