-- Each product of each basket, with the number of baskets that the product and the seller have.
SELECT *, count(*) OVER (PARTITION BY user_id, product_name) AS product_baskets,
       count(DISTINCT order_no) OVER (PARTITION BY user_id) AS seller_baskets
FROM (SELECT DISTINCT user_id, order_no, product_name FROM order_ledger WHERE order_no <> '' AND product_name <> '')
