WITH deliveries AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY user_id, platform, order_no, status, order_ts, customer_name, product_name, quantity,
                            sale_price, profit, cancel_return
           ) > 1 AS is_repeat
    FROM order_ledger
)
SELECT platform, strftime(order_ts, '%Y-%m') AS sales_month,
       count(*) AS line_count,
       count(*) FILTER (is_repeat) AS repeated_lines,
       coalesce(sum(sale_price), 0)::BIGINT AS sales,
       coalesce(sum(sale_price) FILTER (is_repeat), 0)::BIGINT AS repeated_sales
FROM deliveries
GROUP BY ALL
