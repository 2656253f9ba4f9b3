SELECT user_id, order_ts::DATE AS sale_date,
       count(DISTINCT nullif(customer_name, '')) AS total_buyer,
       count(DISTINCT nullif(order_no, '')) AS total_payments,
       coalesce(sum(sale_price), 0)::BIGINT AS price,
       coalesce(sum(quantity), 0)::BIGINT AS total_payment_product,
       count(*) FILTER (cancel_return = 'T') AS number_refunds,
       coalesce(sum(sale_price) FILTER (cancel_return = 'T'), 0)::BIGINT AS refund_amount,
       coalesce(sum(quantity) FILTER (cancel_return = 'T'), 0)::BIGINT AS total_refund
FROM order_ledger
WHERE platform = '스마트스토어' AND order_ts IS NOT NULL
GROUP BY ALL
