-- The rows of the sales export with the names of the cells that reject them.
SELECT
    *,
    [
        CASE
            WHEN coalesce(trim(cell, ' '), '') IN ('', 'NaN') THEN true
            WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN isfinite(try_cast(cell AS DOUBLE))
        END
        FOR cell IN [sales, discount, profit]
    ] AS amount_fits,
    concat_ws(
        ',',
        if(regexp_full_match(row_id, ' *[+-]?\d+ *') AND try_cast(row_id AS BIGINT) IS NOT NULL, NULL, 'row_id'),
        if(amount_fits[1], NULL, 'sales'),
        if(regexp_full_match(quantity, ' *[+-]?\d+ *') AND try_cast(quantity AS INTEGER) IS NOT NULL, NULL, 'quantity'),
        if(amount_fits[2], NULL, 'discount'),
        if(amount_fits[3], NULL, 'profit')
    ) AS bad_fields
FROM order_export
