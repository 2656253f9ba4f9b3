WITH old AS (
    SELECT * EXCLUDE (row_id)
    FROM ably_sales
    WHERE product_order_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, product_order_number ORDER BY row_id DESC) = 1
), new AS (
    SELECT * EXCLUDE (page_id, row_no, cells)
    FROM ably_sales_seen SEMI JOIN sound_ably_sellers USING (user_id)
    WHERE product_order_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, product_order_number ORDER BY page_id DESC, row_no DESC) = 1
)
SELECT *, 'retained' AS outcome FROM old ANTI JOIN new USING (user_id, product_order_number)
UNION ALL
SELECT *, 'inserted' FROM new ANTI JOIN old USING (user_id, product_order_number)
UNION ALL
SELECT *, 'unchanged' FROM (SELECT * FROM new INTERSECT SELECT * FROM old)
UNION ALL
SELECT *, 'updated' FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
SEMI JOIN old USING (user_id, product_order_number)
