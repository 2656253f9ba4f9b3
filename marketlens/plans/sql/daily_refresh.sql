WITH counts AS (
    SELECT split_part(table_name, '_', 1) AS platform, user_id,
           sum(row_count) FILTER (table_name IN ('ably_products', 'cafe24_products')) AS products,
           sum(row_count) FILTER (table_name IN ('ably_sales', 'cafe24_orders')) AS orders
    FROM daily_refresh_restart
    GROUP BY ALL
)
SELECT account_id, user_id, platform, username, mall_id, IF(loaded, 'loaded', 'failed') AS outcome,
       coalesce(products, 0)::BIGINT AS product_rows, coalesce(orders, 0)::BIGINT AS order_rows,
       CASE WHEN products > 0 THEN NULL
            WHEN platform = 'ably' THEN 'No products for Ably user ' || username
            ELSE concat('No products for Cafe24 mall ', mall_id) END AS issue
FROM shop_accounts
JOIN sellers USING (user_id)
LEFT JOIN sound_batches USING (platform, user_id)
LEFT JOIN counts USING (platform, user_id)
WHERE platform IN ('ably', 'cafe24')
