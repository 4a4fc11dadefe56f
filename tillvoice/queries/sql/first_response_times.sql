WITH tweets AS {{exported_tweets}}
SELECT tweet_id, complaint_category, company_replies, unnest(first_reply)
FROM (
    SELECT
        asked.tweet_id,
        asked.complaint_category,
        count(reply.tweet_id) AS company_replies,
        first(
            {
                reply_id: reply.tweet_id,
                reply_account: reply.author_id,
                wait_seconds: date_diff('second', asked.created_time, reply.created_time)
            }
            ORDER BY reply.created_time, reply.tweet_id
        ) FILTER (reply.created_time >= asked.created_time) AS first_reply
    FROM tweets AS asked
    LEFT JOIN tweets AS reply ON reply.parent_id = asked.tweet_id AND NOT reply.inbound
    WHERE asked.inbound
    GROUP BY ALL
)
