SELECT table_name, if(table_name LIKE 'silver.%', 1, 2) AS committed_in, row_count FROM {{silver_gold_run}}
