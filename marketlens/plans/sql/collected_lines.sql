-- The order lines of all platforms after today's refresh, once per trailing period that holds them.
WITH catalogue AS (
    SELECT user_id, mall_id, product_no, product_name
    FROM cafe24_products ANTI JOIN sound_cafe24_sellers USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, mall_id, product_no ORDER BY row_id DESC) = 1
    UNION ALL
    SELECT user_id, mall_id, product_no, product_name
    FROM cafe24_products_seen SEMI JOIN sound_cafe24_sellers USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, mall_id, product_no ORDER BY response_id DESC, record_no DESC) = 1
)
SELECT *
FROM (
    SELECT platform, order_ts, status, product_name, quantity, sale_price, cancel_return
    FROM order_ledger
    WHERE platform = '스마트스토어'
    UNION ALL
    SELECT 'ABLY', payment_date, order_status, product_name, 1, total,
           IF(regexp_matches(order_status, '취소|반품'), 'T', 'F')
    FROM ably_refresh
    UNION ALL
    SELECT 'Homepage', order_date::TIMESTAMP, 'never null', product_name, quantity, payment_amount, canceled
    FROM cafe24_refresh LEFT JOIN catalogue USING (user_id, mall_id, product_no)
)
JOIN trailing_periods ON order_ts >= since
