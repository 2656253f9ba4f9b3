-- One row per distinct post and field that its form requires, with the field's JSON type and text.
WITH posts AS (
    SELECT DISTINCT request_id, user_id, entity,
           coalesce(user_id IN (SELECT user_id FROM sellers), false) AS known,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
    FROM seller_requests
    WHERE request_type = 'post' AND entity IN ('sales', 'products')
), fields AS (
    SELECT *,
           unnest(IF(entity = 'sales',
                     ['payment_date', 'product_order_number', 'order_number', 'product_name', 'option_text', 'total',
                      'order_name', 'phone_number', 'order_status'],
                     ['product_number', 'product_name', 'price', 'discount_period', 'discount_price',
                      'registration_date', 'status_display', 'stock', 'total_review', 'parcel', 'return_shipping_cost',
                      'extra_shipping_cost'])) AS field
    FROM posts
)
SELECT *, json_type(object, '$.' || field) AS kind, json_extract_string(object, '$.' || field) AS given,
       regexp_replace(given, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS trimmed
FROM fields
