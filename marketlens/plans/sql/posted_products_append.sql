WITH valid AS (
    SELECT user_id,
           map(list(field), list(trimmed)) AS t,
           map(list(field), list(TRY_CAST(regexp_extract(trimmed, '^[+-]?\d+$') AS BIGINT))) AS n
    FROM posted_fields
    WHERE entity = 'products' AND known AND kind IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
      AND length(trimmed) BETWEEN 1 AND IF(field = 'product_name', 150, 100)
    GROUP BY request_id, user_id
    HAVING count(*) = 12
)
SELECT * EXCLUDE (row_id) FROM ably_products
UNION ALL
SELECT user_id, t['product_number'], t['product_name'], n['price'], t['discount_period'], t['discount_price'],
       TRY_CAST(regexp_extract(t['registration_date'], '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?$') AS TIMESTAMP),
       t['status_display'], t['stock'], n['total_review'], t['parcel'], n['return_shipping_cost'],
       n['extra_shipping_cost']
FROM valid
