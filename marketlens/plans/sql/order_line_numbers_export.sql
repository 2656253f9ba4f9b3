SELECT DISTINCT user_id, product_order_number FROM ably_sales
