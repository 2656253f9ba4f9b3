-- The owner and the control value of every stored row.
SELECT 'ably' AS platform, 'ably_sales' AS table_name, user_id, NULL AS mall_id, total AS value FROM ably_sales
UNION ALL SELECT 'ably', 'ably_products', user_id, NULL, price FROM ably_products
UNION ALL SELECT 'cafe24', 'cafe24_categories', user_id, mall_id, display_order FROM cafe24_categories
UNION ALL SELECT 'cafe24', 'cafe24_products', user_id, mall_id, price FROM cafe24_products
UNION ALL SELECT 'cafe24', 'cafe24_orders', user_id, mall_id, payment_amount FROM cafe24_orders
UNION ALL SELECT 'cafe24', 'cafe24_coupons', user_id, mall_id, issued_count FROM cafe24_coupons
