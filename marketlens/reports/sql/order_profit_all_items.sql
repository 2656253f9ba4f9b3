WITH costs AS (
    SELECT user_id, mall_id, product_code, supply_price
    FROM cafe24_products
    QUALIFY row_number() OVER (PARTITION BY user_id, mall_id, product_code ORDER BY row_id DESC) = 1
), items AS (
    SELECT user_id, mall_id, order_id, 1 AS item, entry ->> 'product_code' AS product_code,
           (entry ->> 'quantity')::BIGINT AS units
    FROM (SELECT user_id, mall_id, order_id, unnest(json_extract(r, '$.items[*]')) AS entry FROM cafe24_newest_orders)
), costed AS (
    SELECT user_id, mall_id, order_id, item, units, units * supply_price AS cost
    FROM items LEFT JOIN costs USING (user_id, mall_id, product_code)
)
SELECT user_id, mall_id, order_id, payment_amount, count(item) AS item_count, coalesce(sum(units), 0)::BIGINT AS units,
       count(item) FILTER (cost IS NULL) AS uncosted_items,
       IF(uncosted_items = 0, sum(cost), NULL)::BIGINT AS total_cost,
       payment_amount - total_cost AS profit
FROM cafe24_newest_orders LEFT JOIN costed USING (user_id, mall_id, order_id)
GROUP BY user_id, mall_id, order_id, payment_amount
