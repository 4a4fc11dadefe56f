SELECT
    msg_partition,
    msg_offset,
    msg_timestamp,
    max(msg_timestamp) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_mark,
    (epoch_us(high_mark) - epoch_us(msg_timestamp)) // 1000000 AS late_seconds
FROM order_topic
QUALIFY high_mark > msg_timestamp + INTERVAL 1 HOUR
