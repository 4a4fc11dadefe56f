SELECT
    'superstore-sales' AS topic,
    * EXCLUDE (amount_fits, bad_fields, dates) REPLACE (
        try_cast(row_id AS BIGINT) AS row_id,
        dates[1] AS order_date,
        dates[2] AS ship_date,
        nullif(try_cast(sales AS DOUBLE), 'NaN') AS sales,
        try_cast(quantity AS INTEGER) AS quantity,
        nullif(try_cast(discount AS DOUBLE), 'NaN') AS discount,
        nullif(try_cast(profit AS DOUBLE), 'NaN') AS profit
    )
FROM (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(cell, ' *\d\d?/\d\d?/\d{4} *')
                THEN strftime(try_strptime(trim(cell), '%d/%m/%Y'), '%Y-%m-%dT00:00:00')
            END
            FOR cell IN [order_date, ship_date]
        ] AS dates
    FROM {{checked_export}}
)
WHERE bad_fields = ''
