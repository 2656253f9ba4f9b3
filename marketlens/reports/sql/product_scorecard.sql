WITH products AS (
    SELECT user_id, product_name, sum(sale_price)::BIGINT AS sales, avg(IF(cancel_return = 'T', 1, 0)) AS return_rate,
           sum(profit) FILTER (sale_price IS NOT NULL) / nullif(sum(sale_price) FILTER (profit IS NOT NULL), 0)
               AS margin
    FROM trailing_year
    WHERE product_name <> ''
    GROUP BY ALL
    HAVING sales > 0
), accumulated AS (
    SELECT *, sum(sales) OVER (PARTITION BY user_id ORDER BY sales DESC, product_name) AS so_far,
           sum(sales) OVER (PARTITION BY user_id) AS total
    FROM products
)
SELECT user_id, product_name, sales, so_far / total AS cumulative_share,
       CASE WHEN (so_far - sales) * 100 < total * 80 THEN 'A'
            WHEN (so_far - sales) * 100 < total * 95 THEN 'B' ELSE 'C' END
           AS abc_class,
       return_rate, margin
FROM accumulated
