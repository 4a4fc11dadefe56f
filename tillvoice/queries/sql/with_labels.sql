-- The rows of `texts` with their three keyword labels.
SELECT
    *,
    CASE
        WHEN lowered = '' THEN 'Unknown'
        WHEN regexp_matches(lowered, 'delivery|ship|late|delayed|arrive|tracking|package|courier')
            THEN 'Shipping Issue'
        WHEN regexp_matches(lowered, 'broken|damage|defect|quality|wrong|missing|faulty')
            THEN 'Product Defect'
        WHEN regexp_matches(lowered, 'service|support|help|response|rude|staff|contact')
            THEN 'Customer Service'
        WHEN regexp_matches(lowered, 'refund|money|charge|payment|bill|price|expensive')
            THEN 'Payment Issue'
        ELSE 'General Inquiry'
    END AS complaint_category,
    CASE
        WHEN regexp_matches(lowered, 'chair|table|desk|furniture|cabinet|shelf|bookcase')
            THEN 'Furniture'
        WHEN regexp_matches(lowered, 'phone|computer|laptop|tablet|printer|machine|technology|tech')
            THEN 'Technology'
        WHEN regexp_matches(lowered, 'paper|pen|binder|envelope|supplies|office')
            THEN 'Office Supplies'
        ELSE 'Unknown'
    END AS product_category,
    len([word FOR word IN negative_list IF contains(lowered, word)])::INTEGER AS negative_words,
    len([word FOR word IN positive_list IF contains(lowered, word)])::INTEGER AS positive_words,
    CASE sign(negative_words - positive_words)
        WHEN 1 THEN 'Negative' WHEN -1 THEN 'Positive' ELSE 'Neutral'
    END AS sentiment
FROM {{with_lowered}}, (
    SELECT
        list(keyword) FILTER (rule_label = 'Negative') AS negative_list,
        list(keyword) FILTER (rule_label = 'Positive') AS positive_list
    FROM {{built_in_keywords}}
)
