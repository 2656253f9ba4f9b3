SELECT platform, order_ts::DATE - days_in AS window_start,
       coalesce(sum(sale_price), 0)::BIGINT AS sales,
       count(status) AS order_count,
       count(*) FILTER (cancel_return = 'T') AS return_count,
       count(*) FILTER (loaded_at > order_ts + INTERVAL 24 HOURS) AS late_rows
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_in FROM order_ledger WHERE order_ts IS NOT NULL)
GROUP BY ALL
