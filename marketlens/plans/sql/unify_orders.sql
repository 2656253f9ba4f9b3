WITH catalogue AS (
    SELECT user_id, mall_id, product_no, product_name, supply_price
    FROM cafe24_products
    QUALIFY row_number() OVER (PARTITION BY user_id, mall_id, product_no ORDER BY row_id DESC) = 1
)
SELECT * EXCLUDE (loaded_at) FROM order_ledger WHERE platform = '스마트스토어'
UNION ALL
SELECT user_id, 'ABLY', order_number, order_status, payment_date, order_name, product_name, 1, total, NULL,
       IF(contains(order_status, '취소') OR contains(order_status, '반품'), 'T', 'F')
FROM ably_sales
UNION ALL
SELECT user_id, 'Homepage', order_id, CASE 'T' WHEN canceled THEN 'canceled' WHEN paid THEN 'paid' ELSE 'unpaid' END,
       order_date::TIMESTAMP, billing_name, product_name, quantity, payment_amount,
       payment_amount - supply_price * quantity, canceled
FROM cafe24_orders LEFT JOIN catalogue USING (user_id, mall_id, product_no)
