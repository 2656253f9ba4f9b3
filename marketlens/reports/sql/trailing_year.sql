SELECT * FROM order_ledger WHERE order_ts >= TIMESTAMP '2023-03-31 08:00:00'
