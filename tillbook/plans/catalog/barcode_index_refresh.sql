SELECT
    barcode, coalesce(fresh, stored.inventory_item_id) AS inventory_item_id,
    stored.inventory_item_id AS previous_item_id,
    CASE WHEN previous_item_id IS NULL THEN 'inserted' WHEN fresh IS NULL THEN 'kept'
         WHEN fresh = previous_item_id THEN 'unchanged' ELSE 'updated' END AS change
FROM (SELECT barcode, arg_max(inventory_item_id, seq) AS fresh
      FROM {{coded_variants}} GROUP BY barcode)
FULL JOIN barcode_index AS stored USING (barcode)
