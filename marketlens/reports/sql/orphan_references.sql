SELECT 'ably_sales' AS table_name, row_id, user_id, product_name AS missing_value
FROM ably_sales ANTI JOIN ably_products USING (user_id, product_name)
WHERE product_name IS NOT NULL
UNION ALL
SELECT 'cafe24_orders', row_id, user_id, product_no::VARCHAR
FROM cafe24_orders ANTI JOIN cafe24_products USING (user_id, mall_id, product_no)
WHERE product_no IS NOT NULL
UNION ALL
SELECT 'cafe24_products', row_id, user_id, category_no::VARCHAR
FROM cafe24_products ANTI JOIN cafe24_categories USING (user_id, mall_id, category_no)
WHERE category_no IS NOT NULL
UNION ALL
SELECT 'cafe24_categories', row_id, user_id, parent_category_no::VARCHAR
FROM cafe24_categories c
ANTI JOIN cafe24_categories p
    ON p.user_id = c.user_id AND p.mall_id = c.mall_id AND p.category_no = c.parent_category_no
WHERE parent_category_no IS NOT NULL AND category_depth > 1
