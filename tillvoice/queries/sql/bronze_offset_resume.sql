SELECT
    feed,
    msg_partition,
    count(*) FILTER (msg_offset <= first_run_end) AS first_run_rows,
    count(*) - first_run_rows AS second_run_rows,
    count(*) AS total_rows,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - total_rows AS absent_offsets
FROM (
    SELECT
        *,
        max(msg_offset) FILTER (msg_timestamp < TIMESTAMPTZ '2025-02-01 00:00:00+00')
            OVER (PARTITION BY feed, msg_partition) AS first_run_end
    FROM {{both_topics}}
)
GROUP BY feed, msg_partition
