SELECT
    variant_id, inventory_item_id, synced.barcode, file_name,
    inventory_quantity AS storefront_quantity, quantity AS erp_quantity,
    coalesce(inventory_quantity, 0) - quantity AS excess
FROM {{current_variants}} JOIN {{stock_sync}} AS synced USING (inventory_item_id)
WHERE inventory_quantity IS DISTINCT FROM quantity
