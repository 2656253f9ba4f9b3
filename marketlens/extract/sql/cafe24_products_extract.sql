SELECT * EXCLUDE (response_id, record_no) FROM cafe24_products_seen
