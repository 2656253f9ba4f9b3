-- The newest stored row of each Cafe24 order.
SELECT *
FROM cafe24_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, mall_id, order_id ORDER BY row_id DESC) = 1
