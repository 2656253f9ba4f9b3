SELECT user_id, mall_id, product_no, lower(trim(option_color, ' ')) AS colour,
       sum(IF(size = 'XS', quantity, 0))::BIGINT AS size_xs,
       sum(IF(size = 'S', quantity, 0))::BIGINT AS size_s,
       sum(IF(size = 'M', quantity, 0))::BIGINT AS size_m,
       sum(IF(size = 'L', quantity, 0))::BIGINT AS size_l,
       sum(IF(size = 'XL', quantity, 0))::BIGINT AS size_xl,
       sum(IF(size = 'FREE', quantity, 0))::BIGINT AS size_free,
       sum(IF(size IN ('XS', 'S', 'M', 'L', 'XL', 'FREE'), 0, quantity))::BIGINT AS size_other
FROM (SELECT *, upper(trim(option_size, ' ')) AS size FROM current_orders)
WHERE canceled IS DISTINCT FROM 'T' AND product_no IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
