WITH labelled AS (
    SELECT *,
           [coalesce(string_split(name, ') ')[2], name)
            FOR name IN [r ->> 'category_name', r ->> '$.full_category_name.3', r ->> '$.full_category_name.4']]
                AS clean
    FROM cafe24_records
    WHERE entity = 'categories'
)
SELECT user_id, mall_id,
       (r ->> 'category_no')::BIGINT AS category_no,
       (r ->> 'category_depth')::BIGINT AS category_depth,
       (r ->> 'parent_category_no')::BIGINT AS parent_category_no,
       clean[1] AS category_name,
       r ->> 'display_type' AS display_type,
       r ->> '$.full_category_name.1' AS large_category,
       r ->> '$.full_category_name.2' AS mid_category,
       clean[2] AS small_category,
       clean[3] AS sub_category,
       (r ->> '$.full_category_no.1')::BIGINT AS large_category_no,
       nullif((r ->> '$.full_category_no.2')::BIGINT, 0) AS mid_category_no,
       nullif((r ->> '$.full_category_no.3')::BIGINT, 0) AS small_category_no,
       nullif((r ->> '$.full_category_no.4')::BIGINT, 0) AS sub_category_no,
       (r ->> 'root_category_no')::BIGINT AS root_category_no,
       r ->> 'use_main' AS use_main,
       (r ->> 'display_order')::BIGINT AS display_order
FROM labelled
