WITH old AS (
    SELECT user_id, mall_id, product_code, price, created_date
    FROM cafe24_products
    WHERE product_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, mall_id, product_code ORDER BY row_id DESC) = 1
), new AS (
    SELECT user_id, mall_id, product_code, price, created_date
    FROM cafe24_products_seen
    WHERE product_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, mall_id, product_code
                               ORDER BY response_id DESC, record_no DESC) = 1
), repriced AS (
    SELECT user_id, mall_id, product_code, new.price AS new_price, DATE '2024-03-31' AS changed_on
    FROM old JOIN new USING (user_id, mall_id, product_code)
    WHERE old.price IS DISTINCT FROM new.price
)
SELECT user_id, mall_id, product_code, 1 AS version_no, price, created_date AS valid_from, changed_on AS valid_to
FROM old LEFT JOIN repriced USING (user_id, mall_id, product_code)
UNION ALL
SELECT user_id, mall_id, product_code, 2, new_price, changed_on, NULL FROM repriced
UNION ALL
SELECT user_id, mall_id, product_code, 1, price, created_date, NULL
FROM new ANTI JOIN old USING (user_id, mall_id, product_code)
