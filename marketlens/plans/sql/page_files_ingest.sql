SELECT * FROM ably_table_rows
