-- Each built-in keyword in each silver tweet, and whether it stands there as a whole word.
SELECT
    tweet_id, rule_set, priority, rule_label, keyword,
    list_contains(regexp_split_to_array(lowered, '[^\p{L}\p{Nd}_]'), keyword) AS whole_word
FROM (WITH texts AS {{silver_tweets}} FROM {{with_lowered}})
JOIN {{built_in_keywords}} ON contains(lowered, keyword)
