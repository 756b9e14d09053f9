SELECT
    product_id, count(*) AS variant_count, sum(on_hand) AS units,
    coalesce(sum(on_hand) FILTER (cost IS NULL), 0) AS uncosted_units,
    coalesce(sum(on_hand * cost), 0) AS stock_value
FROM (
    SELECT product_id, cost, greatest(coalesce(quantity, inventory_quantity), 0) AS on_hand
    FROM {{current_variants}}
    LEFT JOIN {{stock_sync}} USING (inventory_item_id)
    LEFT JOIN {{cost_import}} USING (inventory_item_id)
)
GROUP BY product_id
