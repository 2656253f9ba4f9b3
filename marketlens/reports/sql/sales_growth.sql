WITH revenue AS (
    SELECT user_id, date_trunc('month', order_ts)::TIMESTAMP AS month, sum(sale_price) AS amount
    FROM order_ledger
    WHERE order_ts IS NOT NULL
    GROUP BY ALL
), axis AS (
    SELECT user_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM revenue GROUP BY user_id
), months AS (
    SELECT user_id, month, coalesce(amount, 0)::BIGINT AS sales,
           lag(sales, 1) OVER seller AS month_base, lag(sales, 12) OVER seller AS year_base
    FROM axis LEFT JOIN revenue USING (user_id, month)
    WINDOW seller AS (PARTITION BY user_id ORDER BY month)
)
SELECT user_id, strftime(month, '%Y-%m') AS sales_month, sales,
       (sum(sales) OVER (PARTITION BY user_id, year(month) ORDER BY month))::BIGINT AS year_to_date,
       CASE WHEN month_base > 0 THEN (sales - month_base) / month_base END AS month_growth,
       CASE WHEN year_base > 0 THEN (sales - year_base) / year_base END AS year_growth
FROM months
