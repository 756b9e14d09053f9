WITH RECURSIVE fields(file_id, record_pos, column_path, content) AS (
    SELECT file_id, record_pos, NULL::VARCHAR, r FROM {{page_records}} WHERE kind = 'orders_rest'
    UNION ALL
    SELECT file_id, record_pos, concat_ws('.', column_path, unnest(json_keys(content))),
           unnest(content -> '$.*')
    FROM fields
    WHERE json_type(content) = 'OBJECT'
)
SELECT column_path, count(*) AS records_with,
       count(*) FILTER (json_type(content) <> 'NULL') AS records_filled
FROM fields
WHERE column_path IS NOT NULL AND json_type(content) <> 'OBJECT'
GROUP BY column_path
