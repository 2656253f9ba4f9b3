WITH revenue AS (
    SELECT user_id, date_diff('month', DATE '2023-03-01', order_ts::DATE) AS x, coalesce(sum(sale_price), 0) AS amount
    FROM order_ledger
    WHERE order_ts >= DATE '2023-03-01' AND order_ts < DATE '2024-03-01'
    GROUP BY ALL
), points AS (
    SELECT user_id, x, amount, coalesce(amount, 0) AS y
    FROM (SELECT user_id, unnest(range(12)) AS x FROM (SELECT DISTINCT user_id FROM revenue))
    LEFT JOIN revenue USING (user_id, x)
)
SELECT user_id, count(amount)::INTEGER AS active_months, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       intercept + 12 * slope AS next_month, CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points
GROUP BY user_id
