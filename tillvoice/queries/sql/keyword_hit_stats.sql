SELECT
    rule_set,
    keyword,
    rule_label,
    count(whole_word) AS hit_tweets,
    count(*) FILTER (whole_word) AS whole_word_tweets,
    count(*) FILTER (overruled) AS overruled_tweets,
    count(*) FILTER (alone AND NOT overruled) AS sole_tweets
FROM {{built_in_keywords}}
LEFT JOIN (
    SELECT
        *,
        priority > min(priority) OVER (PARTITION BY tweet_id, rule_set) AS overruled,
        count(*) OVER (PARTITION BY tweet_id, rule_set, rule_label) = 1 AS alone
    FROM {{keyword_hits}}
) USING (rule_set, rule_label, keyword)
WHERE rule_set <> 'mood'
GROUP BY ALL
