WITH objects AS (
    SELECT entity, r, count(*) OVER (PARTITION BY entity) AS record_count
    FROM cafe24_records WHERE json_type(r) = 'OBJECT'
), fields AS (
    SELECT entity, record_count, unnest(json_keys(r)) AS field_name, unnest(json_type(r, '$.*')) AS kind FROM objects
)
SELECT entity, field_name, record_count, count(*) AS present_count, count(*) FILTER (kind <> 'NULL') AS filled_count
FROM fields
GROUP BY ALL
