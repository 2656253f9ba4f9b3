WITH asked AS (
    SELECT DISTINCT user_id, 'ably_' || unnest(IF(entity = 'all', ['sales', 'products'], [entity])) AS table_name
    FROM seller_requests
    WHERE request_type = 'refresh' AND platform = 'ably' AND entity IN ('sales', 'products', 'all')
      AND user_id IS NOT NULL
), replaced AS (
    SELECT * FROM asked SEMI JOIN sound_ably_sellers USING (user_id)
), written AS (
    SELECT * FROM stored_rows ANTI JOIN replaced USING (table_name, user_id) WHERE platform = 'ably'
    UNION ALL
    SELECT * FROM fetched_rows SEMI JOIN replaced USING (table_name, user_id)
)
SELECT user_id,
       CASE WHEN user_id NOT IN (SELECT user_id FROM asked) THEN 'not_asked'
            WHEN user_id IN (SELECT user_id FROM replaced) THEN 'loaded'
            WHEN user_id IN (SELECT user_id FROM ably_rejects) THEN 'failed'
            ELSE 'no_account' END AS outcome,
       count(*) FILTER (table_name = 'ably_sales') AS sales_rows,
       count(*) FILTER (table_name = 'ably_products') AS product_rows,
       coalesce(sum(value) FILTER (table_name = 'ably_sales'), 0)::BIGINT AS total_sum,
       coalesce(sum(value) FILTER (table_name = 'ably_products'), 0)::BIGINT AS price_sum
FROM (SELECT user_id FROM asked UNION SELECT user_id FROM written) LEFT JOIN written USING (user_id)
GROUP BY user_id
