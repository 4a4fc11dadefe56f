WITH
    dated AS (
        SELECT
            *,
            date_trunc('month', order_date)::DATE AS month_start,
            epoch_us(month_start + INTERVAL 1 MONTH) AS closed
        FROM {{sales_line_history}}
        WHERE order_date IS NOT NULL
    ),
    lines AS (
        SELECT
            category,
            month_start,
            max(sales) FILTER (epoch_us(valid_from) < closed AND coalesce(epoch_us(valid_to) >= closed, true)) AS was,
            max(sales) FILTER (is_current) AS now
        FROM dated
        GROUP BY category, month_start, order_id, product_id
    )
SELECT
    category,
    month_start,
    count(was) AS reported_lines,
    coalesce(sum(was), 0) AS reported_sales,
    count(now) AS current_lines,
    coalesce(sum(now), 0) AS current_sales,
    coalesce(sum(now) FILTER (was IS NULL), 0) AS added_sales,
    coalesce(sum(was) FILTER (now IS NULL), 0) AS removed_sales,
    coalesce(sum(now - was) FILTER (now > was), 0) AS raised_sales,
    coalesce(sum(was - now) FILTER (now < was), 0) AS lowered_sales
FROM lines
WHERE coalesce(was, now) IS NOT NULL
GROUP BY category, month_start
