-- Each row of each page's second table, with its cell texts.
WITH markup AS (
    SELECT page_id, user_id, entity,
           regexp_extract_all(regexp_extract_all(html, '(?s)<table.*?</table>')[2], '(?s)<tr[\s>].*?</tr>') AS trs
    FROM ably_pages
), numbered AS (
    SELECT page_id, generate_subscripts(trs, 1)::INTEGER AS row_no, user_id, entity, unnest(trs) AS tr
    FROM markup
), untagged AS (
    SELECT *, [regexp_replace(td, '<[^>]*>', '', 'g') FOR td IN regexp_extract_all(tr, '(?s)<td.*?</td>')] AS texts
    FROM numbered
), decoded AS (
    SELECT *,
           [replace(replace(replace(replace(t, '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&amp;', '&') FOR t IN texts]
               AS plain
    FROM untagged
)
SELECT page_id, row_no, user_id, entity,
       [nullif(trim(regexp_replace(t, '[\s\x0B\x{A0}]+', ' ', 'g'), ' '), '') FOR t IN plain] AS cells
FROM decoded
