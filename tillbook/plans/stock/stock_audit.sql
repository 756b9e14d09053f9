SELECT variant_id, sku, barcode, inventory_quantity AS original_quantity, action,
       if(action = 'zero', first_item_id, NULL) AS zeroed_item_id
FROM {{orphans}}
