-- The rows of `citing`, once for each distinct order id that their text cites.
SELECT DISTINCT citing.*, upper(citation) AS order_id
FROM citing,
    unnest(regexp_extract_all(' ' || text, '[^A-Za-z0-9]([A-Za-z]{2}-\d{4}-\d+)', 1)) AS found(citation)
