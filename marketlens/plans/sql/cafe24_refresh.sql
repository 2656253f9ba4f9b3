SELECT * EXCLUDE (row_id) FROM cafe24_orders ANTI JOIN sound_cafe24_sellers USING (user_id)
UNION ALL
SELECT * FROM cafe24_orders_extract SEMI JOIN sound_cafe24_sellers USING (user_id)
