SELECT
    file_name, inventory_item_id, count(*) AS sheet_rows, count(DISTINCT dim) AS dim_count,
    min(cost) AS min_cost, max(cost) AS max_cost, arg_max(cost, seq) AS winning_cost
FROM {{cost_matches}}
GROUP BY file_name, inventory_item_id
HAVING count(DISTINCT cost) > 1
