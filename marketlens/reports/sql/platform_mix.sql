SELECT platform, IF(platform = 'Homepage', 'Cafe24', platform) AS platform_label, count(status) AS order_count
FROM trailing_year
GROUP BY ALL
