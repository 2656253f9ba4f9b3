SELECT user_id, grouping(order_place_name, payment_method_name, order_from_mobile)::INTEGER AS rolled_up,
       order_place_name, payment_method_name, order_from_mobile, count(*) AS order_rows,
       coalesce(sum(payment_amount), 0)::BIGINT AS sales, count(*) FILTER (canceled = 'T') AS canceled_rows,
       count(*) FILTER (first_order = 'T') AS first_order_rows
FROM cafe24_orders
GROUP BY user_id, CUBE (order_place_name, payment_method_name, order_from_mobile)
