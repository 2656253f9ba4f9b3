WITH products AS (
    SELECT user_id, product_name, coalesce(sum(sale_price), 0) AS revenue, count(*) AS lines,
           row_number() OVER (PARTITION BY user_id ORDER BY revenue DESC, product_name) AS place
    FROM trailing_year
    WHERE product_name <> ''
    GROUP BY user_id, product_name
)
SELECT user_id, least(place, 11)::INTEGER AS rank_no, IF(place <= 10, product_name, NULL) AS product_name,
       sum(revenue)::BIGINT AS sales, sum(lines)::BIGINT AS line_count
FROM products
GROUP BY 1, 2, 3
