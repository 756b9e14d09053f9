-- Variants on sale that the newest file does not list, and what the audit does if they have stock.
SELECT
    *,
    if(barcode IN (SELECT entry FROM {{list_entries}} WHERE list_name = 'whitelist'),
       'ignore', 'zero') AS action
FROM catalog_variants
JOIN (SELECT barcode, arg_min(inventory_item_id, seq) AS first_item_id
      FROM catalog_variants GROUP BY barcode) USING (barcode)
WHERE available_for_sale AND trim(barcode, {{white_space}}) <> ''
    AND barcode NOT IN (SELECT code FROM {{snapshot_barcodes}})
    AND EXISTS {{snapshot_barcodes}}
