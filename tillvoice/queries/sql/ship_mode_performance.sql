SELECT
    region,
    ship_mode,
    len(delays) AS shipped_lines,
    delays[(len(delays) * 50 + 99) // 100] AS median_delay_days,
    delays[(len(delays) * 95 + 99) // 100] AS p95_delay_days,
    len([delay FOR delay IN delays IF delay > 7]) / len(delays) AS slow_share
FROM (
    SELECT region, ship_mode, list_sort(list((ship_date - order_date)::INTEGER)) AS delays
    FROM {{silver_sales}}
    WHERE ship_date >= order_date
    GROUP BY ALL
)
