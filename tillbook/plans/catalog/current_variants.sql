SELECT * FROM catalog_variants
QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY seq DESC) = 1
