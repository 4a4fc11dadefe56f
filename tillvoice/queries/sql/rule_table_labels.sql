SELECT
    tweet_id,
    rule_set,
    first(rule_label ORDER BY priority, rule_id) AS rule_label,
    first(rule_id ORDER BY priority, rule_id) AS rule_id,
    count(*) AS matching_rules
FROM (WITH texts AS {{silver_tweets}} FROM {{with_lowered}}) AS tweets
JOIN (WITH texts AS (SELECT *, keyword AS text FROM keyword_rules) FROM {{with_lowered}}) AS rules
    ON contains(tweets.lowered, rules.lowered) AND rules.lowered <> ''
GROUP BY ALL
