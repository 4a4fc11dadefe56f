SELECT tweet_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM {{threaded_tweets}}
