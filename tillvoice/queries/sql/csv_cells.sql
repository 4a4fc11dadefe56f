-- The cells of each record after the header, for the file_id and content of each row of `files`.
SELECT
    file_id,
    [
        nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)
    ] AS cells
FROM files, unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS records(record)
