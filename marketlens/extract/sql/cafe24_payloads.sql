-- Each response with whether its body is a JSON object and the non-null value under the entity's name.
SELECT *, CASE WHEN is_object THEN nullif(json_extract(body, '/' || entity), 'null') END AS payload
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
    FROM cafe24_responses
)
