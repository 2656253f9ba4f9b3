SELECT rank() OVER (ORDER BY order_ts DESC) AS recency_rank,
       platform, order_no, status, order_ts, customer_name, product_name, quantity, sale_price, profit
FROM trailing_year
