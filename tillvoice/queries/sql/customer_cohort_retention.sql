WITH
    lines AS (FROM {{silver_sales}} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
    cohorts AS (
        SELECT customer_id, date_trunc('quarter', min(order_date))::DATE AS cohort_start FROM lines GROUP BY ALL
    ),
    sizes AS (SELECT cohort_start, count(*) AS customers FROM cohorts GROUP BY ALL)
SELECT
    cohort_start,
    date_diff('quarter', cohort_start, order_date)::INTEGER AS quarters_since,
    count(DISTINCT customer_id) AS active_customers,
    sum(sales) AS total_sales,
    min(customers) AS cohort_customers,
    active_customers / cohort_customers AS retention
FROM lines
JOIN cohorts USING (customer_id)
JOIN sizes USING (cohort_start)
GROUP BY cohort_start, quarters_since
