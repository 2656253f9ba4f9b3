-- The last record of each fetched order.
SELECT *
FROM cafe24_orders_seen
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, mall_id, order_id ORDER BY response_id DESC, record_no DESC) = 1
