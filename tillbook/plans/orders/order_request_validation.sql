SELECT
    seq AS request_seq,
    CASE WHEN count(name) = 0 THEN 'empty'
         WHEN bool_and(name LIKE '#%') THEN 'valid'
         ELSE 'missing_hash' END AS verdict,
    count(name) AS name_count,
    if(verdict = 'valid', string_agg(name, ', ' ORDER BY pos), NULL) AS order_names
FROM control_lines LEFT JOIN {{request_names}} AS n ON n.request_seq = seq
WHERE list_name = 'order_requests'
GROUP BY seq
