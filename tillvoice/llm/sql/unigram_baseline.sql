WITH texts AS (
    SELECT doc_id, held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    -- DuckDB has no CRC-32, so the table folds says which documents are held out.
    FROM documents JOIN folds USING (doc_id)
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token FROM texts
), counts AS (
    SELECT token, count(*) FILTER (NOT held_out) AS seen FROM tokens GROUP BY token
), model AS (
    SELECT token, seen, sum(seen) OVER () AS total, count(*) FILTER (seen > 0) OVER () AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (seen > 0) AS n_known,
    CAST(max(total) AS BIGINT) AS train_tokens,
    sum(log10((seen + 0.1)::DOUBLE / (total + 0.1 * (kinds + 1))::DOUBLE)) AS base_score
FROM tokens JOIN model USING (token)
GROUP BY doc_id, held_out
