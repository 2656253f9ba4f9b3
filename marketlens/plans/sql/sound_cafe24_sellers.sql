SELECT user_id FROM shop_accounts WHERE platform = 'cafe24' EXCEPT SELECT user_id FROM cafe24_rejects
