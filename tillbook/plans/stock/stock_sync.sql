SELECT inventory_item_id, barcode, quantity, file_name,
       count(*) OVER (PARTITION BY inventory_item_id) AS updates
FROM {{feed_updates}}
QUALIFY row_number() OVER (PARTITION BY inventory_item_id ORDER BY dropped_at DESC, seq DESC) = 1
