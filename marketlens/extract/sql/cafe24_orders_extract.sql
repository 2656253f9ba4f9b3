SELECT * EXCLUDE (response_id, record_no, r) FROM cafe24_orders_seen
