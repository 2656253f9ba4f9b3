SELECT table_name, user_id, count(*) FILTER (old) AS rows_before, count(*) FILTER (NOT old) AS rows_after
FROM (SELECT *, true AS old FROM stored_rows UNION ALL SELECT *, false FROM fetched_rows)
WHERE platform = 'cafe24'
GROUP BY ALL
