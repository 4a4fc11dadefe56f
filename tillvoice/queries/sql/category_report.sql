SELECT category, round(total_sales, 2) AS sales, total_complaints, round(complaint_rate, 2) AS complaint_pct
FROM {{gold_sales_vs_complaints}}
