SELECT
    field_name,
    CASE
        WHEN coalesce(cell, '') = '' THEN 'missing'
        WHEN NOT regexp_full_match(cell, '\d\d?/\d\d?/\d{4}') THEN 'unreadable'
        WHEN try_strptime(cell, '%d/%m/%Y') <> try_strptime(cell, '%m/%d/%Y') THEN 'ambiguous'
        WHEN try_strptime(cell, '%d/%m/%Y') IS NOT NULL THEN 'day_first'
        WHEN try_strptime(cell, '%m/%d/%Y') IS NOT NULL THEN 'month_first_only'
        ELSE 'unreadable'
    END AS verdict,
    count(*) AS cell_count,
    count(*) / (SELECT count(*) FROM order_export) AS share
FROM (
    SELECT 'order_date' AS field_name, trim(order_date, ' ') AS cell FROM order_export
    UNION ALL
    SELECT 'ship_date', trim(ship_date, ' ') FROM order_export
)
GROUP BY field_name, verdict
