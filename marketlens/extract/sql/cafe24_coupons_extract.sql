SELECT user_id, mall_id, r ->> 'coupon_no' AS coupon_no, nullif(amounts[1], 0) AS benefit_price,
       r ->> 'coupon_type' AS coupon_type, r ->> 'coupon_name' AS coupon_name, record_date AS created_date,
       r ->> 'deleted' AS deleted, r ->> 'benefit_text' AS benefit_text, percentage AS benefit_percentage,
       r ->> 'issue_member_join' AS issue_member_join, issued AS issued_count
FROM cafe24_checked_records
WHERE entity = 'coupons' AND sound
