SELECT strftime(order_ts, '%Y-%m') AS sales_month, shown AS platform,
       coalesce(sum(sale_price) FILTER (sold_on = shown), 0)::BIGINT AS sales
FROM (
    SELECT order_ts, sale_price, platform AS sold_on, unnest(['ABLY', 'Homepage', '스마트스토어']) AS shown
    FROM trailing_year
)
GROUP BY 1, 2
