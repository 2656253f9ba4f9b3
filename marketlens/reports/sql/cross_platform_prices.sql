WITH lowest AS (
    SELECT side, user_id,
           regexp_replace(regexp_replace(lower(nfc_normalize(product_name)), '(?s)\[.*?\]|<.*?>', '', 'g'),
                          '[^\pL\p{Nd}]', '', 'g') AS match_name,
           min(price) AS price
    FROM (
        SELECT 'ably' AS side, user_id, product_name, price FROM ably_products
        UNION ALL
        SELECT 'cafe24', user_id, product_name, price FROM cafe24_products
    )
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, match_name, a.price AS ably_price, c.price AS cafe24_price, a.price - c.price AS price_gap
FROM lowest a JOIN lowest c USING (user_id, match_name)
WHERE a.side = 'ably' AND c.side = 'cafe24' AND match_name <> ''
