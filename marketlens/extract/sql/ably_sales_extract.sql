SELECT * EXCLUDE (cells)
FROM (SELECT DISTINCT * EXCLUDE (page_id, row_no) FROM ably_sales_seen)
