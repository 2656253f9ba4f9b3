-- Every readable sales row, each time it was seen.
SELECT page_id, row_no, cells, user_id, times[1] AS payment_date, cells[2] AS product_order_number,
       cells[3] AS order_number, cells[4] AS product_name, cells[5] AS option_text, numbers[6] AS total,
       cells[7] AS order_name, cells[8] AS phone_number, cells[9] AS order_status
FROM ably_checked_rows
WHERE entity = 'sales' AND reason IS NULL
