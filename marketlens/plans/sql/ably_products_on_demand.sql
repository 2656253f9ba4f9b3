WITH asking AS (
    SELECT DISTINCT user_id
    FROM seller_requests
    WHERE request_type = 'refresh' AND platform = 'ably' AND entity IN ('products', 'all') AND user_id IS NOT NULL
), fetched AS (
    SELECT user_id, list_sort(list_distinct(list(product_number))) AS numbers FROM ably_products_extract GROUP BY ALL
), outcomes AS (
    SELECT user_id,
           CASE WHEN user_id IN (SELECT user_id FROM sound_ably_sellers) THEN 'loaded'
                WHEN user_id IN (SELECT user_id FROM ably_rejects) THEN 'failed'
                ELSE 'no_account' END AS outcome
    FROM asking
)
SELECT user_id, outcome, CASE WHEN outcome = 'loaded' THEN coalesce(numbers, []) END AS product_numbers
FROM outcomes LEFT JOIN fetched USING (user_id)
