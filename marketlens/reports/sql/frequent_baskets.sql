WITH RECURSIVE singles AS (
    SELECT user_id, seller_baskets, product_name, list(order_no) AS baskets FROM basket_items GROUP BY ALL
), sets AS (
    SELECT user_id, seller_baskets, [product_name] AS product_names, baskets FROM singles
    UNION ALL
    SELECT s.user_id, s.seller_baskets, list_append(product_names, product_name),
           list_intersect(s.baskets, p.baskets) AS shared
    FROM sets s JOIN singles p ON p.user_id = s.user_id AND p.product_name > s.product_names[-1]
    WHERE len(shared) >= 3 AND len(shared) * 1000 >= s.seller_baskets
)
SELECT user_id, product_names, len(baskets) AS basket_count, len(baskets) / seller_baskets AS support
FROM sets
WHERE len(product_names) > 1
