SELECT table_name, user_id, count(*) AS row_count, coalesce(sum(value), 0)::BIGINT AS value_sum
FROM (
    SELECT * FROM stored_rows ANTI JOIN sound_batches USING (platform, user_id)
    UNION ALL
    SELECT * FROM fetched_rows SEMI JOIN sound_batches USING (platform, user_id)
)
GROUP BY ALL
