WITH per_seller AS (
    SELECT platform, user_id, 1 AS attempted, IF(loaded, 1, 0) AS succeeded, IF(loaded, 0, 1) AS failed,
           IF(loaded, coalesce(old.n, 0), 0) AS rows_deleted, IF(loaded, coalesce(new.n, 0), 0) AS rows_loaded
    FROM (SELECT DISTINCT platform, user_id FROM shop_accounts WHERE platform IN ('ably', 'cafe24'))
    LEFT JOIN sound_batches USING (platform, user_id)
    LEFT JOIN (SELECT platform, user_id, count(*) AS n FROM stored_rows GROUP BY ALL) old USING (platform, user_id)
    LEFT JOIN (SELECT platform, user_id, count(*) AS n FROM fetched_rows GROUP BY ALL) new USING (platform, user_id)
)
SELECT * FROM per_seller
UNION ALL
SELECT platform, NULL, count(user_id), count(*) FILTER (succeeded = 1), count(*) FILTER (failed = 1),
       coalesce(sum(rows_deleted), 0)::BIGINT, coalesce(sum(rows_loaded), 0)::BIGINT
FROM (SELECT unnest(['ably', 'cafe24']) AS platform) LEFT JOIN per_seller USING (platform)
GROUP BY platform
