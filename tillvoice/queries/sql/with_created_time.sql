-- The rows of `stamped` with the UTC time and day that created_at names.
SELECT
    *,
    CASE
        WHEN regexp_full_match(
            created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}'
        ) THEN make_timestamp(epoch_us(try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y')))
        WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\dZ?')
            THEN try_strptime(created_at, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%d %H:%M:%S'])
    END AS created_time,
    created_time::DATE AS created_day
FROM stamped
