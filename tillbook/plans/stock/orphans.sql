SELECT * FROM {{unlisted_variants}}
WHERE inventory_quantity > 0
QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY seq DESC) = 1
