SELECT
    reply_account,
    complaint_category,
    count(*) AS answered_tweets,
    avg((wait_seconds <= 3600)::INTEGER) AS within_hour_share,
    avg(wait_seconds) AS avg_wait_seconds,
    list(wait_seconds ORDER BY wait_seconds)[(count(*) + 1) // 2] AS median_wait_seconds,
    list(wait_seconds ORDER BY wait_seconds)[(9 * count(*) + 9) // 10] AS p90_wait_seconds
FROM {{first_response_times}}
WHERE reply_id IS NOT NULL
GROUP BY ALL
