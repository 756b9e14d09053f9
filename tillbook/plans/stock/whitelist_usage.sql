SELECT
    entry AS barcode,
    CASE WHEN count(variant_id) = 0 THEN 'not_in_catalog'
         WHEN entry IN (SELECT code FROM {{snapshot_barcodes}}) THEN 'listed_by_erp'
         WHEN bool_or(inventory_quantity > 0 AND available_for_sale) THEN 'protecting'
         ELSE 'nothing_on_sale' END AS effect,
    coalesce(sum(inventory_quantity) FILTER (inventory_quantity > 0 AND available_for_sale), 0)
        AS units_on_sale
FROM (SELECT DISTINCT entry FROM {{list_entries}} WHERE list_name = 'whitelist')
LEFT JOIN catalog_variants AS v ON v.barcode = entry
GROUP BY entry
