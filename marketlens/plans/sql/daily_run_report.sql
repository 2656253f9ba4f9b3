WITH totals AS (
    SELECT table_name, coalesce(sum(row_count), 0)::BIGINT AS figure
    FROM (
        SELECT unnest(['ably_sales', 'ably_products', 'cafe24_categories', 'cafe24_products', 'cafe24_orders',
                       'cafe24_coupons']) AS table_name
    )
    LEFT JOIN daily_refresh_restart USING (table_name)
    GROUP BY ALL
), issues AS (
    SELECT account_id, issue FROM daily_refresh WHERE issue IS NOT NULL
    UNION ALL
    SELECT NULL, 'No product data found across all platforms'
    WHERE (SELECT sum(figure) FROM totals WHERE table_name IN ('ably_products', 'cafe24_products')) = 0
)
SELECT 'account' AS section, account_id, unnest(['product_rows', 'order_rows']) AS item,
       unnest([product_rows, order_rows]) AS figure
FROM daily_refresh
UNION ALL
SELECT 'table', NULL, table_name, figure FROM totals
UNION ALL
SELECT 'issue', account_id, issue, 1 FROM issues
UNION ALL
SELECT 'verdict', NULL, IF(count(*) = 0, 'passed', 'failed'), count(*) FROM issues
