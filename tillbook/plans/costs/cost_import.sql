SELECT inventory_item_id, cost, style_color, dim, seq AS sheet_seq
FROM {{cost_matches}}
QUALIFY row_number() OVER (PARTITION BY inventory_item_id ORDER BY seq DESC) = 1
