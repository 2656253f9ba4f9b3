SELECT * FROM current_orders
WHERE canceled IS DISTINCT FROM 'T' AND order_date IS NOT NULL AND trim(member_id, ' ') <> ''
