-- The exported tweets with their root and depth, and the nearest tweet at or above them that names a product.
WITH RECURSIVE
    tweets AS {{exported_tweets}},
    walk(tweet_id, root_id, depth, source) AS (
        SELECT tweet_id, tweet_id, 0, if(names_product, {id: tweet_id, depth: 0, product: product_category}, NULL)
        FROM tweets
        WHERE parent_id IS NULL OR parent_id NOT IN (SELECT tweet_id FROM tweets)
        UNION ALL
        SELECT
            reply.tweet_id, root_id, depth + 1,
            if(names_product, {id: reply.tweet_id, depth: depth + 1, product: product_category}, source)
        FROM walk
        JOIN tweets AS reply ON reply.parent_id = walk.tweet_id
    )
SELECT * FROM tweets LEFT JOIN walk USING (tweet_id)
