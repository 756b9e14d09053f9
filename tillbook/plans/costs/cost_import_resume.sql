SELECT
    c.file_name, c.style_color, c.dim,
    CASE WHEN bool_or(seq IN {{finished_cost_rows}}) THEN 'skipped'
         WHEN count(inventory_item_id) > 0 THEN 'done' ELSE 'not_found' END AS status,
    count(DISTINCT seq) AS sheet_rows,
    count(DISTINCT inventory_item_id) AS items_updated,
    arg_max(m.cost, seq) AS cost
FROM {{cost_rows}} AS c
LEFT JOIN (FROM {{cost_matches}} WHERE seq NOT IN {{finished_cost_rows}}) AS m USING (seq)
WHERE c.verdict = 'valid'
GROUP BY c.file_name, c.style_color, c.dim
