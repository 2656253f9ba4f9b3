SELECT user_id, platform,
       coalesce(sum(sale_price), 0)::BIGINT AS sales,
       count(status) AS order_count,
       count(*) FILTER (cancel_return = 'T') AS return_count
FROM period_lines
WHERE period = 'year' AND platform IN ('ABLY', 'Homepage', '스마트스토어', 'ALL')
GROUP BY ALL
