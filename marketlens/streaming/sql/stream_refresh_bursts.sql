WITH presses AS (
    SELECT *, lag(requested_at) OVER (PARTITION BY user_id, platform ORDER BY requested_at) AS previous
    FROM (SELECT DISTINCT * FROM seller_requests)
    WHERE request_type = 'refresh' AND user_id IS NOT NULL AND platform IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (requested_at > previous + INTERVAL 300 SECONDS)
               OVER (PARTITION BY user_id, platform ORDER BY requested_at) AS burst_no
    FROM presses
)
SELECT user_id, platform, min(requested_at) AS burst_start, max(requested_at) AS burst_end, count(*) AS request_count,
       min(request_id) AS first_request_id
FROM numbered
GROUP BY user_id, platform, burst_no
