WITH days AS (
    SELECT user_id, order_ts::DATE AS sale_date, coalesce(sum(sale_price), 0)::BIGINT AS sales
    FROM order_ledger
    WHERE order_ts IS NOT NULL
    GROUP BY ALL
), baselines AS (
    SELECT d.user_id, d.sale_date, d.sales, earlier.sales::HUGEINT AS past
    FROM (SELECT *, sale_date - unnest(range(1, 29))::INTEGER AS past_date FROM days) d
    LEFT JOIN days earlier ON earlier.user_id = d.user_id AND earlier.sale_date = d.past_date
)
SELECT user_id, sale_date, sales, avg(coalesce(past, 0)) AS baseline_mean,
       stddev_pop(coalesce(past, 0)) AS baseline_stddev,
       count(past)::INTEGER AS active_days,
       active_days >= 14
       AND (28 * sales - sum(past)) * (28 * sales - sum(past)) > 9 * (28 * sum(past * past) - sum(past) * sum(past))
           AS unusual
FROM baselines
GROUP BY user_id, sale_date, sales
