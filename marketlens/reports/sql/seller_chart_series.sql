WITH points AS (
    SELECT user_id, shown, strftime(order_ts, '%Y-%m') AS label,
           coalesce(sum(sale_price) FILTER (shown = 'ALL' OR shown = platform), 0)::BIGINT AS sales
    FROM (SELECT *, unnest(['ABLY', 'Homepage', '스마트스토어', 'ALL']) AS shown FROM trailing_year)
    GROUP BY 1, 2, 3
)
SELECT user_id, shown AS platform, list(label ORDER BY label) AS month_labels, list(sales ORDER BY label) AS totals
FROM points
GROUP BY ALL
