WITH asking AS (
    SELECT user_id FROM seller_requests
    WHERE request_type = 'refresh' AND platform = 'ably' AND entity IN ('sales', 'all')
), lines AS (
    SELECT DISTINCT user_id, product_order_number, product_name, order_status
    FROM ably_sales_extract SEMI JOIN asking USING (user_id) SEMI JOIN sound_ably_sellers USING (user_id)
)
SELECT user_id, (row_number() OVER listed)::INTEGER AS preview_no, product_order_number, product_name, order_status
FROM lines
WINDOW listed AS (
    PARTITION BY user_id ORDER BY product_order_number NULLS LAST, product_name NULLS LAST, order_status NULLS LAST
)
QUALIFY preview_no <= 100
