WITH sold AS (
    SELECT user_id, product_name, count(DISTINCT product_order_number) AS lines
    FROM ably_sales
    WHERE payment_date::DATE BETWEEN DATE '2023-12-02' AND DATE '2024-02-29'
    GROUP BY ALL
)
SELECT user_id, product_number, product_name,
       IF(stock = '품절', 0, TRY_CAST(regexp_extract(replace(stock, ',', ''), '^\d+$') AS BIGINT)) AS stock_units,
       coalesce(lines, 0) AS lines_sold, stock_units::DOUBLE * 90 / nullif(lines, 0) AS cover_days
FROM current_listings LEFT JOIN sold USING (user_id, product_name)
