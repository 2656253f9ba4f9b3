WITH wanted AS (
    SELECT period, unnest(['ABLY', 'Homepage', '스마트스토어', 'ALL']) AS shown FROM trailing_periods
), figures AS (
    SELECT wanted.period, shown,
           [coalesce(sum(sale_price), 0)::BIGINT, count(status), count(*) FILTER (cancel_return = 'T')] AS three
    FROM wanted LEFT JOIN collected_lines lines ON lines.period = wanted.period AND shown IN (platform, 'ALL')
    GROUP BY ALL
)
SELECT period, unnest(['sales', 'order_count', 'return_count']) AS panel, shown AS platform, NULL::VARCHAR AS label,
       unnest(three) AS figure
FROM figures
UNION ALL
SELECT wanted.period, 'trend', shown, strftime(order_ts, '%Y-%m'),
       IF(shown = 'ALL', sum(sale_price), coalesce(sum(sale_price) FILTER (platform = shown), 0))::BIGINT
FROM wanted JOIN collected_lines lines ON lines.period = 'year'
GROUP BY 1, 3, 4
UNION ALL
SELECT period, 'platform_mix', platform, IF(platform = 'Homepage', 'Cafe24', platform), count(status)
FROM collected_lines
GROUP BY ALL
UNION ALL
SELECT period, 'product_mix', platform, product_name, count(quantity) FROM collected_lines GROUP BY ALL
