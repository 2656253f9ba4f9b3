WITH holders AS (SELECT DISTINCT user_id FROM shop_accounts WHERE platform = 'ably')
SELECT user_id, entity, page_id, row_no, reason
FROM ably_checked_rows SEMI JOIN holders USING (user_id)
WHERE reason IS NOT NULL
UNION ALL
SELECT user_id, entity, page_id, NULL, 'no_table'
FROM ably_pages SEMI JOIN holders USING (user_id)
WHERE entity IN ('sales', 'products') AND coalesce(html, '') NOT LIKE '%</table>%</table>%'
UNION ALL
SELECT user_id, entity, NULL, NULL, 'missing'
FROM (SELECT user_id, unnest(['sales', 'products']) AS entity FROM holders) ANTI JOIN ably_pages USING (user_id, entity)
