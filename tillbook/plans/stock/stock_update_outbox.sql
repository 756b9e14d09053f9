SELECT
    seq AS feed_seq, inventory_item_id, 'gid://shop/Location/' || location AS location_id, quantity,
    'correction' AS reason, 'logistics://update/' || barcode AS reference_uri,
    concat_ws('|', 'set_quantity', epoch_us(dropped_at), file_name,
              location, inventory_item_id, quantity, seq) AS request_key
FROM {{feed_updates}}, {{primary_location}}
