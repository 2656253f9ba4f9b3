SELECT row_id, user_id, mall_id, order_id, order_date, slice_no, slice_start, slice_end
FROM cafe24_orders
JOIN (
    VALUES (0, DATE '2024-01-02', DATE '2024-03-31'), (1, DATE '2023-10-04', DATE '2024-01-01'),
           (2, DATE '2023-07-06', DATE '2023-10-03'), (3, DATE '2022-02-14', DATE '2023-07-05')
) slices (slice_no, slice_start, slice_end) ON order_date BETWEEN slice_start AND slice_end
