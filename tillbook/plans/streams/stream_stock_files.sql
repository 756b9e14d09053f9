SELECT barcode, quantity, file_name, count(*) OVER (PARTITION BY barcode) AS rows_seen,
       coalesce(items, 0) AS item_count
FROM {{valid_feed}}
LEFT JOIN (SELECT barcode, count(DISTINCT inventory_item_id) AS items
           FROM catalog_variants GROUP BY barcode) USING (barcode)
WHERE barcode <> ''
QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY dropped_at DESC, seq DESC) = 1
