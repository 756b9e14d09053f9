-- Order lines with the catalog's barcode as their sku.
SELECT l.* REPLACE (if(v.variant_id IS NULL, 'Unavailable', v.barcode) AS sku)
FROM {{order_lines}} AS l LEFT JOIN {{current_variants}} AS v ON l.variant_id = v.variant_id
