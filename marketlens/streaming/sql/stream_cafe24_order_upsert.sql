SELECT * EXCLUDE (response_id, record_no, r), response_id FROM cafe24_newest_orders
