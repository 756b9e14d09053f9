SELECT inventory_item_id, location AS location_id, barcode, units AS quantity, file_name
FROM {{checked_feed}} JOIN {{barcode_index_refresh}} USING (barcode), {{primary_location}}
WHERE file_name NOT IN (SELECT file_name FROM {{stock_feed_validation}} WHERE NOT file_accepted)
QUALIFY row_number() OVER (PARTITION BY inventory_item_id ORDER BY dropped_at DESC, seq DESC) = 1
