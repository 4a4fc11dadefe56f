SELECT * EXCLUDE (msg_partition, msg_offset) FROM {{stream_bronze_sales}}
