SELECT DISTINCT ON (user_id, cells)
       user_id, cells[2] AS product_number, cells[6] AS product_name, numbers[7] AS price,
       cells[8] AS discount_period, cells[9] AS discount_price, times[10] AS registration_date,
       cells[11] AS status_display, cells[12] AS stock, numbers[14] AS total_review, cells[15] AS parcel,
       numbers[16] AS return_shipping_cost, numbers[17] AS extra_shipping_cost
FROM ably_checked_rows
WHERE entity = 'products' AND reason IS NULL
