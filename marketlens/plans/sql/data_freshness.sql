WITH today AS (
    SELECT DISTINCT user_id, platform, TIMESTAMP '2024-03-31 08:00:00' AS run_at, IF(loaded, 'loaded', 'failed') outcome
    FROM shop_accounts LEFT JOIN sound_batches USING (platform, user_id)
    WHERE platform IN ('ably', 'cafe24')
), entries AS (
    SELECT * FROM today
    UNION ALL
    SELECT user_id, platform, run_at, outcome FROM seller_loads SEMI JOIN today USING (user_id, platform)
)
SELECT user_id, platform, last_loaded_at, (DATE '2024-03-31' - last_loaded_at::DATE)::INT AS stale_days,
       count(DISTINCT run_at) FILTER (last_loaded_at IS NULL OR run_at > last_loaded_at) AS failed_runs
FROM (
    SELECT *, max(run_at) FILTER (outcome = 'loaded') OVER (PARTITION BY user_id, platform) AS last_loaded_at
    FROM entries
)
GROUP BY ALL
