SELECT
    code AS barcode, count(*) AS variant_count, count(DISTINCT product_id) AS product_count,
    count(*) FILTER (v.barcode <> code) AS padded_count,
    count(*) FILTER (inventory_quantity > 0 AND available_for_sale) AS sellable_count,
    arg_min(inventory_item_id, seq) AS first_item_id,
    arg_max(inventory_item_id, seq) AS last_item_id
FROM {{coded_variants}} AS v
GROUP BY code
HAVING variant_count > 1 OR padded_count > 0
