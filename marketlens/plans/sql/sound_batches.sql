SELECT 'ably' AS platform, user_id, true AS loaded FROM sound_ably_sellers
UNION ALL
SELECT 'cafe24', user_id, true FROM sound_cafe24_sellers
