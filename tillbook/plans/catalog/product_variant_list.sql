SELECT variant_id, product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY seq) - 1 AS variant_pos, barcode
FROM (
    FROM catalog_variants
    WHERE product_id IN (SELECT entry FROM {{list_entries}} WHERE list_name = 'product_ids')
    QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY seq DESC) = 1
)
