SELECT table_name, count(user_id) AS row_count
FROM (
    SELECT unnest(['ably_sales', 'ably_products', 'cafe24_categories', 'cafe24_products', 'cafe24_orders',
                   'cafe24_coupons']) AS table_name
) LEFT JOIN stored_rows USING (table_name)
GROUP BY ALL
