WITH first_accounts AS (
    SELECT user_id, account_id, mall_id
    FROM shop_accounts
    WHERE platform = 'cafe24'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY account_id) = 1
), asking AS (
    SELECT DISTINCT user_id, account_id, first_accounts.mall_id
    FROM seller_requests LEFT JOIN first_accounts USING (user_id)
    WHERE request_type = 'refresh' AND platform = 'cafe24' AND user_id IS NOT NULL
), loaded AS (
    SELECT user_id, mall_id
    FROM cafe24_payloads SEMI JOIN asking USING (user_id, mall_id)
    WHERE entity IN ('categories', 'products', 'orders', 'coupons', 'product')
    GROUP BY ALL
    HAVING count(DISTINCT nullif(entity, 'product')) = 4 AND count(payload) = count(*)
    EXCEPT
    SELECT user_id, mall_id FROM cafe24_checked_records WHERE NOT sound
), written AS (
    SELECT user_id, table_name FROM stored_rows ANTI JOIN loaded USING (user_id, mall_id)
    UNION ALL
    SELECT user_id, table_name FROM fetched_rows SEMI JOIN loaded USING (user_id, mall_id)
)
SELECT user_id, account_id, asking.mall_id,
       CASE WHEN account_id IS NULL THEN 'no_account' WHEN loaded.mall_id IS NULL THEN 'failed' ELSE 'loaded' END
           AS outcome,
       count(*) FILTER (table_name = 'cafe24_categories') AS category_rows,
       count(*) FILTER (table_name = 'cafe24_products') AS product_rows,
       count(*) FILTER (table_name = 'cafe24_orders') AS order_rows,
       count(*) FILTER (table_name = 'cafe24_coupons') AS coupon_rows
FROM asking LEFT JOIN loaded USING (user_id) LEFT JOIN written USING (user_id)
GROUP BY ALL
