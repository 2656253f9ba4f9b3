WITH counts AS (
    SELECT platform, user_id,
           count(*) FILTER (table_name IN ('ably_products', 'cafe24_products')) AS products,
           count(*) FILTER (table_name IN ('ably_sales', 'cafe24_orders')) AS orders
    FROM stored_rows
    GROUP BY ALL
)
SELECT account_id, platform, user_id, username, IF(platform = 'cafe24', mall_id, NULL) AS mall_id,
       coalesce(products, 0) AS product_rows,
       IF(platform = 'ably', coalesce(orders, 0), NULL) AS sales_rows,
       IF(platform = 'cafe24', coalesce(orders, 0), NULL) AS order_rows
FROM shop_accounts JOIN sellers USING (user_id) LEFT JOIN counts USING (platform, user_id)
WHERE platform IN ('ably', 'cafe24')
