WITH RECURSIVE walk AS (
    SELECT user_id, mall_id, category_no, [category_no] AS visited, parent_category_no AS next_no
    FROM current_categories
    UNION ALL
    SELECT w.user_id, w.mall_id, w.category_no, list_append(visited, c.category_no), c.parent_category_no
    FROM walk w JOIN current_categories c
        ON c.user_id = w.user_id AND c.mall_id = w.mall_id AND c.category_no = w.next_no
    WHERE NOT list_contains(visited, c.category_no)
)
SELECT user_id, mall_id, category_no, visited[-1] AS ancestor_no, (len(visited) - 1)::INTEGER AS distance,
       bool_or(next_no IS NOT DISTINCT FROM category_no) OVER (PARTITION BY user_id, mall_id, category_no) AS in_loop
FROM walk
