WITH filing AS (
    SELECT user_id, mall_id, product_no, category_no
    FROM cafe24_products
    QUALIFY row_number() OVER (PARTITION BY user_id, mall_id, product_no ORDER BY row_id DESC) = 1
), levelled AS (
    SELECT user_id, mall_id, large_category, mid_category, small_category, payment_amount,
           unnest([0, 1, 2, 3]) AS level_no
    FROM cafe24_orders
    LEFT JOIN filing USING (user_id, mall_id, product_no)
    LEFT JOIN current_categories USING (user_id, mall_id, category_no)
)
SELECT user_id, mall_id, level_no, IF(level_no >= 1, large_category, NULL) AS large_category,
       IF(level_no >= 2, mid_category, NULL) AS mid_category, IF(level_no = 3, small_category, NULL) AS small_category,
       count(*) AS order_rows, coalesce(sum(payment_amount), 0)::BIGINT AS sales
FROM levelled
GROUP BY 1, 2, 3, 4, 5, 6
