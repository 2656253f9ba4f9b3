SELECT DISTINCT user_id, product_order_number, product_name, order_status FROM ably_sales
