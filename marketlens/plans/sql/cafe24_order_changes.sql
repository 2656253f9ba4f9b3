SELECT user_id, mall_id, order_id,
       CASE WHEN old.row_id IS NULL THEN 'new' WHEN new.response_id IS NULL THEN 'gone' ELSE 'changed' END
           AS change_type,
       old.paid AS old_paid, new.paid AS new_paid, old.canceled AS old_canceled, new.canceled AS new_canceled,
       old.payment_amount AS old_payment_amount, new.payment_amount AS new_payment_amount
FROM current_orders old FULL JOIN cafe24_newest_orders new USING (user_id, mall_id, order_id)
WHERE user_id IN (SELECT user_id FROM sound_cafe24_sellers)
  AND (change_type <> 'changed' OR old_paid IS DISTINCT FROM new_paid OR old_canceled IS DISTINCT FROM new_canceled
       OR old_payment_amount IS DISTINCT FROM new_payment_amount)
