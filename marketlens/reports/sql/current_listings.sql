-- The newest stored row of each Ably product.
SELECT *
FROM ably_products
WHERE product_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, product_number ORDER BY row_id DESC) = 1
