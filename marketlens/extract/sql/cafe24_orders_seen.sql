-- Every readable order with its position and its whole record.
WITH optioned AS (
    SELECT *,
           IF((r ->> '$.items[0].options[0].option_name') = '사이즈', 'size', 'colour') AS first_slot,
           CASE WHEN (r ->> '$.items[0].options[1].option_name') = '색상' THEN 'colour'
                WHEN (r ->> '$.items[0].options[1]') IS NOT NULL THEN 'size' END AS second_slot,
           r ->> '$.items[0].options[0].option_value.option_text' AS first_text,
           r ->> '$.items[0].options[1].option_value.option_text' AS second_text
    FROM cafe24_checked_records
    WHERE entity = 'orders' AND sound
)
SELECT response_id, record_no, r, user_id, mall_id,
       r ->> 'order_id' AS order_id,
       (r ->> '$.items[0].product_no')::BIGINT AS product_no,
       r ->> '$.items[0].product_code' AS product_code,
       amounts[1] AS benefit_price,
       nullif(r ->> 'member_id', '') AS member_id,
       nullif(r ->> 'member_email', '') AS member_email,
       r ->> 'billing_name' AS billing_name,
       r ->> '$.payment_method_name[0]' AS payment_method_name,
       r ->> 'paid' AS paid,
       r ->> 'canceled' AS canceled,
       record_date AS order_date,
       r ->> 'first_order' AS first_order,
       r ->> 'order_from_mobile' AS order_from_mobile,
       amounts[2] AS initial_order_amount,
       amounts[3] AS actual_order_amount,
       amounts[4] AS payment_amount,
       r ->> 'order_place_name' AS order_place_name,
       (r ->> '$.items[0].quantity')::BIGINT AS quantity,
       CASE 'size' WHEN second_slot THEN second_text WHEN first_slot THEN first_text END AS option_size,
       CASE 'colour' WHEN second_slot THEN second_text WHEN first_slot THEN first_text END AS option_color
FROM optioned
