WITH periods AS (
    SELECT user_id, product_number, product_name, TRY_CAST(left(discount_period, 10) AS DATE) AS period_start,
           TRY_CAST(right(discount_period, 10) AS DATE) AS period_end
    FROM current_listings
    WHERE regexp_full_match(discount_period, '\d{4}-\d\d-\d\d ~ \d{4}-\d\d-\d\d')
), placed AS (
    SELECT *, payment_date::DATE BETWEEN period_start AND period_end AS is_during,
           period_start - payment_date::DATE BETWEEN 1 AND period_end - period_start + 1 AS is_before
    FROM periods LEFT JOIN ably_sales USING (user_id, product_name)
    WHERE period_start <= period_end
)
SELECT user_id, product_number, period_start, period_end,
       count(*) FILTER (is_during) AS lines_during, coalesce(sum(total) FILTER (is_during), 0)::BIGINT AS sales_during,
       count(*) FILTER (is_before) AS lines_before, coalesce(sum(total) FILTER (is_before), 0)::BIGINT AS sales_before
FROM placed
GROUP BY ALL
