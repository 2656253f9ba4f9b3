-- The newest stored row of each Cafe24 category.
SELECT *
FROM cafe24_categories
WHERE category_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, mall_id, category_no ORDER BY row_id DESC) = 1
