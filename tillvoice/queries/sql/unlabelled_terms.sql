SELECT
    rule_set,
    term,
    row_number() OVER (PARTITION BY rule_set ORDER BY unlabelled_tweets DESC, term)::INTEGER AS term_rank,
    unlabelled_tweets,
    all_tweets,
    unlabelled_tweets / all_tweets AS unlabelled_share
FROM (
    SELECT
        rule_set,
        term,
        count(*) FILTER (
            if(rule_set = 'product', product_category = 'Unknown', complaint_category = 'General Inquiry')
        ) AS unlabelled_tweets,
        count(*) AS all_tweets
    FROM {{tweet_terms}}, unnest(['complaint', 'product']) AS sets(rule_set)
    GROUP BY ALL
)
WHERE 3 * unlabelled_tweets >= 2 * all_tweets
QUALIFY term_rank <= 100
