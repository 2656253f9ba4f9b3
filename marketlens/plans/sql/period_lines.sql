-- Each ledger line once per trailing period that holds it, under its own platform and again under 'ALL'.
SELECT period, user_id, unnest([nullif(platform, 'ALL'), 'ALL']) AS platform, status, sale_price, cancel_return
FROM order_ledger
JOIN trailing_periods ON order_ts >= since
