SELECT platform, time_bucket(INTERVAL 5 MINUTES, fetched_at) AS window_start, count(*) AS fetch_count,
       count(*) FILTER (failed) AS failure_count, failure_count / fetch_count AS failure_rate,
       count(DISTINCT user_id) FILTER (failed) AS failed_sellers
FROM (
    SELECT 'ably' AS platform, user_id, fetched_at, coalesce(html, '') NOT LIKE '%</table>%</table>%' AS failed
    FROM ably_pages
    UNION ALL
    SELECT 'cafe24', user_id, fetched_at, payload IS NULL FROM cafe24_payloads
)
GROUP BY 1, 2
