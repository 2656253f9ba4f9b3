SELECT user_id, platform, strftime(order_ts, '%Y-%m') AS sales_month,
       coalesce(sum(sale_price), 0)::BIGINT AS sales,
       count(status) AS order_count,
       count(*) FILTER (cancel_return = 'T') AS return_count,
       max(CASE WHEN loaded_at < DATE '2024-03-01' THEN 0 WHEN loaded_at < DATE '2024-03-16' THEN 1 ELSE 2 END)
           AS last_batch
FROM order_ledger
WHERE order_ts IS NOT NULL
GROUP BY ALL
