SELECT entry AS barcode, count(v.seq) > 0 AS found,
       arg_min(product_id, v.seq) AS product_id, arg_min(variant_id, v.seq) AS variant_id
FROM {{list_entries}} LEFT JOIN catalog_variants AS v ON v.barcode = entry
WHERE list_name = 'barcode_lookups'
GROUP BY entry
