-- Every readable product with its position and the first category of its newest detail.
WITH details AS (
    SELECT user_id, mall_id, (r ->> 'product_no')::BIGINT AS product_no,
           (r ->> '$.category[0].category_no')::BIGINT AS category_no
    FROM cafe24_records
    WHERE entity = 'product'
    QUALIFY row_number() OVER (PARTITION BY user_id, mall_id, product_no ORDER BY response_id DESC) = 1
), listed AS (
    SELECT *, (r ->> 'product_no')::BIGINT AS product_no FROM cafe24_checked_records WHERE entity = 'products' AND sound
)
SELECT response_id, record_no, user_id, mall_id, product_no, r ->> 'product_code' AS product_code, category_no,
       r ->> 'product_name' AS product_name, amounts[1] AS price_excluding_tax, amounts[2] AS price,
       amounts[3] AS retail_price, amounts[4] AS supply_price, r ->> 'display' AS display, r ->> 'selling' AS selling,
       r ->> 'product_condition' AS product_condition, record_date AS created_date, r ->> 'sold_out' AS sold_out
FROM listed LEFT JOIN details USING (user_id, mall_id, product_no)
