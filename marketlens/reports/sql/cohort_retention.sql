WITH placed AS (
    SELECT *, min(order_date) OVER (PARTITION BY user_id, mall_id, member_id) AS joined,
           strftime(joined, '%Y-%m') AS cohort_month
    FROM member_orders
), sizes AS (
    SELECT user_id, mall_id, cohort_month, count(DISTINCT member_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT user_id, mall_id, cohort_month, date_diff('month', joined, order_date)::INTEGER AS months_since,
       count(DISTINCT member_id) AS active_members, cohort_size, active_members / cohort_size AS retention,
       coalesce(sum(payment_amount), 0)::BIGINT AS sales
FROM placed JOIN sizes USING (user_id, mall_id, cohort_month)
GROUP BY user_id, mall_id, cohort_month, months_since, cohort_size
