WITH members AS (
    SELECT user_id, mall_id, member_id, (DATE '2024-03-31' - max(order_date))::INTEGER AS recency_days,
           count(*) AS frequency, coalesce(sum(payment_amount), 0)::BIGINT AS monetary
    FROM member_orders
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (mall ORDER BY recency_days DESC) - 1) // count(*) OVER mall)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (mall ORDER BY frequency) - 1) // count(*) OVER mall)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (mall ORDER BY monetary) - 1) // count(*) OVER mall)::INTEGER AS m_score
FROM members
WINDOW mall AS (PARTITION BY user_id, mall_id)
