-- Sales and product rows with every cell also read as a time and as an amount, and the row's fault, if any.
WITH readings AS (
    SELECT *,
           [CASE WHEN regexp_full_match(c, '\d{4}(-\d\d-|\.\d\d\.)\d\d( ([01]\d|2[0-3])(:[0-5]\d){1,2})?')
                 THEN try_strptime(replace(c, '.', '-'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) END
            FOR c IN cells] AS times,
           [CASE WHEN regexp_full_match(c, ' *[+-]?\d+ *') THEN TRY_CAST(c AS BIGINT) END
            FOR c IN [replace(replace(t, ',', ''), IF(i = 14, '개', '원'), '') FOR t, i IN cells]] AS numbers
    FROM ably_table_rows
    WHERE entity IN ('sales', 'products')
)
SELECT *,
       CASE WHEN len(cells) <> IF(entity = 'sales', 9, 17) THEN 'cell_count'
            WHEN entity = 'sales'
                 AND list_count([cells[1], cells[6]]) > list_count([times[1]]) + list_count([numbers[6]])
                THEN 'bad_value'
            WHEN entity = 'products'
                 AND list_count([cells[10], cells[7], cells[14], cells[16], cells[17]])
                     > list_count([times[10]]) + list_count([numbers[7], numbers[14], numbers[16], numbers[17]])
                THEN 'bad_value'
       END AS reason
FROM readings
