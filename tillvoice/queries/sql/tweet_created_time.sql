SELECT tweet_id, created_at, created_time, created_day FROM {{timed_tweets}}
