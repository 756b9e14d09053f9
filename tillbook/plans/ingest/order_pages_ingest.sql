SELECT * FROM {{listed_orders}}
WHERE file_id IN (SELECT file_id FROM {{landed_page_check}} WHERE verdict = 'ok')
