SELECT inventory_item_id, arg_max(cost, seq) AS cost, max(seq) AS sheet_seq,
       count(*) AS rows_applied
FROM {{cost_matches}}
WHERE seq NOT IN {{finished_cost_rows}}
GROUP BY inventory_item_id
