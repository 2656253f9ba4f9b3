SELECT user_id, platform,
       coalesce(sum(sale_price), 0)::BIGINT AS sales,
       count(status) AS order_count,
       count(*) FILTER (cancel_return = 'T') AS return_count
FROM (
    SELECT user_id, platform, order_ts, status, sale_price, cancel_return
    FROM order_ledger
    WHERE platform = '스마트스토어'
    UNION ALL
    SELECT user_id, 'ABLY', payment_date, order_status, total, IF(regexp_matches(order_status, '취소|반품'), 'T', 'F')
    FROM ably_refresh
    UNION ALL
    SELECT user_id, 'Homepage', order_date::TIMESTAMP, 'never null', payment_amount, canceled FROM cafe24_refresh
)
WHERE order_ts >= TIMESTAMP '2023-03-31 08:00:00'
GROUP BY ALL
