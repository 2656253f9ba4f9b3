WITH valid AS (
    SELECT request_id, user_id, map(list(field), list(trimmed)) AS t
    FROM posted_fields JOIN posted_sales_append USING (request_id, user_id)
    WHERE accepted
    GROUP BY ALL
)
SELECT request_id, user_id,
       TRY_CAST(regexp_extract(t['payment_date'], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP)
           AS payment_date,
       t['product_order_number']::DOUBLE::BIGINT::VARCHAR AS product_order_number, t['order_number'] AS order_number,
       t['product_name'] AS product_name, t['option_text'] AS option_text, t['total']::DOUBLE::BIGINT AS total,
       t['order_name'] AS order_name, t['phone_number'] AS phone_number, t['order_status'] AS order_status
FROM valid
