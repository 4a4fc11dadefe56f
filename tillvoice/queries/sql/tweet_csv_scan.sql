WITH files AS (SELECT file_id, decode(file_bytes) AS content FROM csv_drops WHERE feed = 'tweets')
SELECT
    file_id, cells[1] AS tweet_id, cells[2] AS author_id, cells[3] AS inbound, cells[4] AS created_at,
    cells[5] AS text, cells[6] AS response_tweet_id, cells[7] AS in_response_to_tweet_id
FROM {{csv_cells}}
WHERE len(cells) = 7
