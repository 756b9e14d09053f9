-- Every listed record as r, with GraphQL edges unwrapped.
SELECT kind, file_id, landed_at, record_pos, if(kind LIKE '%_rest', entry, entry -> 'node') AS r
FROM (SELECT *, unnest(found -> '$[*]') AS entry,
             generate_subscripts(found -> '$[*]', 1) - 1 AS record_pos
      FROM {{landed_pages}} WHERE http_status = 200)
