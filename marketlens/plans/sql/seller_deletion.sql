WITH leaving AS (
    SELECT DISTINCT user_id, true AS deleted
    FROM seller_requests SEMI JOIN sellers USING (user_id)
    WHERE request_type = 'delete_seller'
)
SELECT table_name, user_id, count(*) AS rows_before, count(*) FILTER (deleted IS NULL) AS rows_after
FROM (
    SELECT 'sellers' AS table_name, user_id FROM sellers
    UNION ALL SELECT 'shop_accounts', user_id FROM shop_accounts
    UNION ALL SELECT 'ably_sales', user_id FROM ably_sales
    UNION ALL SELECT 'ably_products', user_id FROM ably_products
) LEFT JOIN leaving USING (user_id)
GROUP BY ALL
