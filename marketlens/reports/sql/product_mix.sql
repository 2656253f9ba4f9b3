SELECT platform, product_name, count(quantity) AS line_count
FROM trailing_year
WHERE platform IN ('ABLY', 'Homepage', '스마트스토어')
GROUP BY ALL
