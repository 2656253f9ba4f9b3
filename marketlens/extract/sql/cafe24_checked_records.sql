-- Each record with its amounts, date, percentage and count converted, and whether all that were given could be.
WITH texts AS (
    SELECT *,
           CASE entity
               WHEN 'products' THEN [r ->> 'price_excluding_tax', r ->> 'price', r ->> 'retail_price',
                                     r ->> 'supply_price']
               WHEN 'orders' THEN [r ->> '$.actual_order_amount.coupon_discount_price',
                                   r ->> '$.initial_order_amount.order_price_amount',
                                   r ->> '$.actual_order_amount.order_price_amount',
                                   r ->> 'payment_amount']
               WHEN 'coupons' THEN [r ->> 'benefit_price']
               ELSE []
           END AS amount_texts,
           CASE WHEN entity = 'orders' THEN left(r ->> 'order_date', 10)
                WHEN entity IN ('products', 'coupons') THEN left(r ->> 'created_date', 10) END AS date_text,
           CASE WHEN entity = 'coupons' THEN r ->> 'benefit_percentage' END AS percentage_text,
           CASE WHEN entity = 'coupons' THEN r ->> 'issued_count' END AS count_text
    FROM cafe24_records
), converted AS (
    SELECT *,
           [TRY_CAST(regexp_extract(t, '^(-?\d+)(\.\d+)?$', 1) AS BIGINT) FOR t IN amount_texts] AS amounts,
           TRY_CAST(regexp_extract(date_text, '^\d{4}-\d\d-\d\d$') AS DATE) AS record_date,
           TRY_CAST(regexp_extract(percentage_text, '^-?\d+(\.\d+)?$') AS DECIMAL(5, 2)) AS percentage,
           TRY_CAST(regexp_extract(count_text, '^[+-]?\d+$') AS BIGINT) AS issued
    FROM texts
)
SELECT *,
       list_count(amounts) = list_count(amount_texts)
       AND (record_date IS NULL) = (date_text IS NULL)
       AND (percentage IS NULL) = (percentage_text IS NULL)
       AND (issued IS NULL) = (count_text IS NULL) AS sound
FROM converted
