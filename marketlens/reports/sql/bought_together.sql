SELECT user_id, a.product_name AS product_a, b.product_name AS product_b, count(*) AS basket_count,
       basket_count / a.product_baskets AS confidence_a, basket_count / b.product_baskets AS confidence_b,
       basket_count * a.seller_baskets / (a.product_baskets * b.product_baskets) AS lift
FROM basket_items a JOIN basket_items b USING (user_id, order_no)
WHERE a.product_name < b.product_name
GROUP BY user_id, a.product_name, b.product_name, a.product_baskets, b.product_baskets, a.seller_baskets
HAVING count(*) >= 2
