WITH products AS (
    SELECT *, kind = 'products_rest' AS is_rest,
           if(is_rest, r -> '$.variants[*]', r -> '$.variants.edges[*].node') AS variants
    FROM {{page_records}}
    WHERE kind IN ('products_rest', 'products_graphql')
)
SELECT
    if(is_rest, 'gid://shop/ProductVariant/', '') || (v ->> 'id') AS variant_id,
    if(is_rest, 'gid://shop/Product/', '') || (r ->> 'id') AS product_id,
    if(is_rest, 'gid://shop/InventoryItem/' || (v ->> 'inventory_item_id'),
       v ->> '$.inventoryItem.id') AS inventory_item_id,
    v ->> 'sku' AS sku, v ->> 'barcode' AS barcode,
    (v ->> if(is_rest, 'inventory_quantity', 'inventoryQuantity'))::BIGINT AS inventory_quantity,
    if(is_rest, NULL, v ->> 'availableForSale')::BOOLEAN AS available_for_sale,
    file_id, count(*) OVER (PARTITION BY variant_id) AS listings
FROM (SELECT *, unnest(variants) AS v, generate_subscripts(variants, 1) AS pos FROM products)
WHERE variant_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY variant_id ORDER BY file_id DESC, record_pos DESC, pos DESC) = 1
