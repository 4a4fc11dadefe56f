-- In Latin-1 each byte is the code point of its character.
WITH files AS (
    SELECT
        file_id,
        array_to_string(
            [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(file_bytes), '..')], ''
        ) AS content
    FROM csv_drops
    WHERE feed = 'sales'
)
SELECT
    file_id, cells[1] AS row_id, cells[2] AS order_id, cells[3] AS order_date, cells[4] AS ship_date,
    cells[5] AS ship_mode, cells[6] AS customer_id, cells[7] AS customer_name, cells[8] AS segment,
    cells[9] AS country, cells[10] AS city, cells[11] AS state, cells[12] AS postal_code,
    cells[13] AS region, cells[14] AS product_id, cells[15] AS category, cells[16] AS sub_category,
    cells[17] AS product_name, cells[18] AS sales, cells[19] AS quantity, cells[20] AS discount,
    cells[21] AS profit
FROM {{csv_cells}}
WHERE len(cells) = 21
