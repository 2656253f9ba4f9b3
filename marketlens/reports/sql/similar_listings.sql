WITH names AS (
    SELECT side, row_id, user_id, regexp_replace(lower(nfc_normalize(product_name)), '[^\pL\p{Nd}]', '', 'g') AS name
    FROM (
        SELECT 'ably' AS side, row_id, user_id, product_name FROM ably_products
        UNION ALL
        SELECT 'cafe24', row_id, user_id, product_name FROM cafe24_products
    )
), sets AS (
    SELECT *, list_distinct([substring(name, i, 2) FOR i IN range(1, length(name))]) AS grams
    FROM names
    WHERE length(name) > 1
)
SELECT a.row_id AS ably_row_id, c.row_id AS cafe24_row_id, user_id,
       len(list_intersect(a.grams, c.grams)) / len(list_distinct(a.grams || c.grams)) AS similarity
FROM sets a JOIN sets c USING (user_id)
WHERE a.side = 'ably' AND c.side = 'cafe24' AND similarity >= 0.6
