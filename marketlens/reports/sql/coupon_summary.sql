WITH offered AS (
    SELECT user_id, mall_id, count(*) FILTER (deleted IS DISTINCT FROM 'T') AS live, sum(issued_count) AS handed_out
    FROM (
        SELECT *
        FROM cafe24_coupons
        WHERE coupon_no IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, mall_id, coupon_no ORDER BY row_id DESC) = 1
    )
    GROUP BY ALL
)
SELECT user_id, mall_id, coalesce(live, 0) AS live_coupons, coalesce(handed_out, 0)::BIGINT AS issued,
       count(*) FILTER (benefit_price > 0) AS coupon_orders,
       coalesce(sum(benefit_price) FILTER (benefit_price > 0), 0)::BIGINT AS discount_total,
       count(order_id) FILTER (coalesce(benefit_price, 0) <= 0) AS plain_orders,
       avg(payment_amount) FILTER (benefit_price > 0) AS mean_with_coupon,
       avg(payment_amount) FILTER (coalesce(benefit_price, 0) <= 0) AS mean_without_coupon
FROM current_orders FULL JOIN offered USING (user_id, mall_id)
GROUP BY ALL
