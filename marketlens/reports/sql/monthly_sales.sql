SELECT strftime(order_ts, '%Y-%m') AS sales_month, sum(sale_price)::BIGINT AS sales FROM trailing_year GROUP BY ALL
