SELECT user_id, grain, date_trunc(grain, order_ts)::DATE AS period_start,
       coalesce(sum(sale_price), 0)::BIGINT AS sales,
       count(status) AS order_count,
       count(*) FILTER (cancel_return = 'T') AS return_count
FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM order_ledger WHERE order_ts IS NOT NULL)
GROUP BY ALL
