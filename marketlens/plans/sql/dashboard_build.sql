WITH wanted AS (
    SELECT period, unnest(['ABLY', 'Homepage', '스마트스토어', 'ALL']) AS platform
    FROM (SELECT unnest(['day', 'week', 'month', 'year']) AS period)
)
SELECT period, platform,
       coalesce(sum(sale_price), 0)::BIGINT AS sales,
       count(status) AS order_count,
       count(*) FILTER (cancel_return = 'T') AS return_count,
       format('{:,}', sales) AS sales_text
FROM wanted LEFT JOIN period_lines USING (period, platform)
GROUP BY period, platform
