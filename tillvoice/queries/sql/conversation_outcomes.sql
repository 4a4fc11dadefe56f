SELECT
    root_id,
    len(turns) AS customer_tweets,
    company_tweets,
    turns[1].complaint_category AS complaint_category,
    turns[1].sentiment AS first_sentiment,
    turns[-1].sentiment AS last_sentiment,
    duration_seconds
FROM (
    SELECT
        root_id,
        list(struct_pack(complaint_category, sentiment) ORDER BY depth, created_time NULLS FIRST, tweet_id)
            FILTER (inbound) AS turns,
        count(*) FILTER (NOT inbound) AS company_tweets,
        date_diff('second', min(created_time), max(created_time)) AS duration_seconds
    FROM {{threaded_tweets}}
    WHERE root_id IS NOT NULL
    GROUP BY root_id
)
WHERE len(turns) > 0
