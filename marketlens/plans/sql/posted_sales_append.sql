WITH judged AS (
    SELECT *,
           TRY_CAST(IF(kind = 'VARCHAR', regexp_extract(given, '^[+-]?\d+$'), given) AS DOUBLE) AS number,
           CASE WHEN kind IS NULL THEN 'required'
                WHEN kind = 'NULL' THEN 'null'
                WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN 'invalid'
                WHEN field IN ('total', 'product_order_number') THEN
                    CASE WHEN number IS NULL OR number <> floor(number) THEN 'invalid'
                         WHEN number NOT BETWEEN -2147483648 AND 2147483647 THEN 'range' END
                WHEN trimmed = '' THEN 'blank'
                WHEN length(trimmed) > CASE field WHEN 'product_name' THEN 150 WHEN 'phone_number' THEN 30
                                                  WHEN 'order_name' THEN 20 WHEN 'order_status' THEN 20 ELSE 50 END
                    THEN 'max_length'
           END AS code
    FROM posted_fields
    WHERE entity = 'sales'
), answers AS (
    SELECT request_id, user_id,
           IF(object IS NULL,
              ['body:invalid'],
              list_sort(list_distinct(list(field || ':' || code) || [IF(known, NULL, 'user_id:unknown')]))) AS errors
    FROM judged
    GROUP BY request_id, user_id, known, object
)
SELECT request_id, user_id, len(errors) = 0 AS accepted, errors FROM answers
