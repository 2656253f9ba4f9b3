SELECT platform, user_id, product_name, count(*) AS line_estimate,
       (sum(count(*)) OVER (PARTITION BY platform))::BIGINT AS platform_lines
FROM order_ledger
WHERE product_name <> '' AND platform IN ('ABLY', 'Homepage', '스마트스토어')
GROUP BY platform, user_id, product_name
QUALIFY line_estimate * 1000 >= platform_lines
