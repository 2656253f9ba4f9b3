WITH wanted AS (
    SELECT user_id, period, unnest(['ABLY', 'Homepage', '스마트스토어', 'ALL']) AS platform
    FROM (SELECT user_id, unnest(['week', 'month', 'year']) AS period FROM sellers)
)
SELECT user_id, period, platform,
       coalesce(sum(sale_price), 0)::BIGINT AS sales,
       count(status) AS order_count,
       count(*) FILTER (cancel_return = 'T') AS return_count
FROM wanted LEFT JOIN period_lines USING (user_id, period, platform)
GROUP BY ALL
