WITH periods AS (
    SELECT * FROM trailing_periods WHERE period <> 'day'
), lines AS (
    SELECT * EXCLUDE (since, cancel_return, loaded_at)
    FROM order_ledger SEMI JOIN sellers USING (user_id) JOIN periods ON order_ts >= since
), known AS (
    SELECT * FROM lines WHERE platform IN ('ABLY', 'Homepage', '스마트스토어')
), trend AS (
    SELECT user_id, shown AS platform, strftime(order_ts, '%Y-%m') AS label,
           IF(shown = 'ALL', sum(sale_price), coalesce(sum(sale_price) FILTER (sold_on = shown), 0))::BIGINT AS figure
    FROM (
        SELECT user_id, order_ts, sale_price, platform AS sold_on,
               unnest(['ABLY', 'Homepage', '스마트스토어', 'ALL']) AS shown
        FROM lines
        WHERE period = 'year'
    )
    GROUP BY 1, 2, 3
)
SELECT user_id, period, unnest(['sales', 'order_count', 'return_count']) AS panel, platform, NULL::VARCHAR AS label,
       unnest([sales, order_count, return_count]) AS figure
FROM seller_dashboard_export
UNION ALL BY NAME
SELECT 'trend' AS panel, period, trend.* FROM trend, periods
UNION ALL BY NAME
SELECT 'platform_mix' AS panel, user_id, period, platform, IF(platform = 'Homepage', 'Cafe24', platform) AS label,
       count(status) AS figure
FROM lines
GROUP BY ALL
UNION ALL BY NAME
SELECT 'product_mix' AS panel, user_id, period, platform, product_name AS label, count(quantity) AS figure
FROM known
GROUP BY ALL
UNION ALL BY NAME
SELECT 'all_orders' AS panel, *, rank() OVER (PARTITION BY user_id, period ORDER BY order_ts DESC) AS figure FROM lines
UNION ALL BY NAME
SELECT 'platform_orders' AS panel, * FROM known
