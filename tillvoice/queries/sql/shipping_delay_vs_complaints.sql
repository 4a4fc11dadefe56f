SELECT
    date_trunc('week', day)::DATE AS week_start,
    count(delay) AS shipped_lines,
    count(*) FILTER (delay > 7) AS slow_lines,
    avg(delay) AS avg_delay_days,
    count(about_shipping) AS tweet_count,
    count(*) FILTER (about_shipping) AS shipping_complaints,
    avg(about_shipping::INTEGER) AS shipping_share
FROM (
    SELECT order_date AS day, ship_date - order_date AS delay FROM {{silver_sales}} WHERE delay >= 0
    UNION ALL BY NAME
    SELECT created_day AS day, complaint_category = 'Shipping Issue' AS about_shipping FROM {{timed_tweets}}
)
WHERE day IS NOT NULL
GROUP BY ALL
