SELECT platform,
       IF(order_no <> '', order_no, '-') AS order_no,
       IF(status <> '', status, '-') AS status,
       strftime(order_ts, '%Y-%m-%d %H:%M:%S') AS order_time,
       IF(customer_name <> '', customer_name, '-') AS customer_name,
       IF(product_name <> '', product_name, '-') AS product_name,
       coalesce(quantity, 0) AS quantity,
       coalesce(sale_price, 0) AS sale_price,
       coalesce(profit, 0) AS profit
FROM order_ledger
WHERE order_ts >= TIMESTAMP '2024-02-29 08:00:00' AND platform IN ('ABLY', 'Homepage', '스마트스토어')
