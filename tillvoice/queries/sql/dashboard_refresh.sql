WITH
    kpis AS (SELECT total_sales, total_complaints::DOUBLE AS total_complaints FROM {{dashboard_kpis}}),
    categories AS (SELECT category, COLUMNS(* EXCLUDE category)::DOUBLE FROM {{gold_sales_vs_complaints}}),
    cells AS {{gold_product_complaints}},
    nodes AS {{region_category_hierarchy}}
SELECT 'kpi' AS panel, NULL::VARCHAR AS row_label, NULL::VARCHAR AS column_label, measure, amount
FROM kpis UNPIVOT INCLUDE NULLS (amount FOR measure IN (total_sales, total_complaints))
UNION ALL
SELECT 'categories', category, NULL, measure, amount
FROM categories UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE category)))
UNION ALL
SELECT 'heatmap', product_category, complaint_category, 'total_complaints', coalesce(total_complaints, 0)
FROM (SELECT DISTINCT products.product_category, kinds.complaint_category FROM cells AS products, cells AS kinds)
LEFT JOIN cells USING (product_category, complaint_category)
UNION ALL
SELECT if(node_level = 'region', 'regions', 'region_categories'), region, category, measure, amount
FROM nodes UNPIVOT INCLUDE NULLS (amount FOR measure IN (chart_sales, chart_color))
