WITH cells AS (
    SELECT platform,
           unnest(['order_no', 'status', 'order_ts', 'customer_name', 'product_name', 'quantity', 'sale_price',
                   'profit', 'cancel_return']) AS column_name,
           unnest([order_no, status, order_ts::VARCHAR, customer_name, product_name, quantity::VARCHAR,
                   sale_price::VARCHAR, profit::VARCHAR, cancel_return]) AS value
    FROM order_ledger
)
SELECT platform, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count
FROM cells
GROUP BY ALL
