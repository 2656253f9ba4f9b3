SELECT * EXCLUDE (row_id) FROM ably_sales ANTI JOIN sound_ably_sellers USING (user_id)
UNION ALL
SELECT * FROM ably_sales_extract SEMI JOIN sound_ably_sellers USING (user_id)
