WITH
    gold AS {{gold_regional_analysis}},
    reduced AS (
        SELECT region, category, any_value(total_sales) AS total_sales, sum(total_complaints) AS total_complaints
        FROM gold
        GROUP BY ALL
    ),
    both_forms AS (
        SELECT region, category, total_sales AS sold, total_complaints AS heard, true AS charted FROM gold
        UNION ALL
        SELECT *, false FROM reduced
    )
SELECT
    node_level,
    region,
    if(node_level = 'category', category, NULL) AS category,
    sum(sold) FILTER (NOT charted) AS total_sales,
    (sum(heard) FILTER (NOT charted))::BIGINT AS total_complaints,
    sum(heard * sold) FILTER (NOT charted) / total_sales AS weighted_complaints,
    sum(sold) FILTER (charted) AS chart_sales,
    sum(heard * sold) FILTER (charted) / chart_sales AS chart_color
FROM both_forms, unnest(['region', 'category']) AS levels(node_level)
GROUP BY 1, 2, 3
