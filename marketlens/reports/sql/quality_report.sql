WITH issues AS (
    SELECT 'account' AS kind, account_id,
           IF(platform = 'ably', 'No products for Ably user ' || username,
              concat('No products for Cafe24 mall ', mall_id)) AS message,
           1 AS issue_count
    FROM account_statistics
    WHERE product_rows = 0
    UNION ALL
    SELECT 'global', NULL, 'No product data found across all platforms', 1
    WHERE NOT EXISTS (SELECT * FROM ably_products) AND NOT EXISTS (SELECT * FROM cafe24_products)
)
SELECT * FROM issues
UNION ALL
SELECT 'verdict', NULL, IF(count(*) = 0, 'passed', 'failed'), count(*) FROM issues
