SELECT
    file_id, kind,
    CASE WHEN http_status = 429 OR (doc ->> '$.errors[0].message') LIKE '%THROTTLED%'
             THEN 'throttled'
         WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
         WHEN doc IS NULL THEN 'undecodable'
         WHEN coalesce(json_type(found), 'NULL') = 'NULL' THEN 'no_data'
         ELSE 'ok' END AS verdict,
    CASE WHEN verdict <> 'ok' THEN 0 WHEN kind = 'refund_document' THEN 1
         ELSE json_array_length(found) END AS records
FROM {{landed_pages}}
