WITH dumped AS (FROM {{due_orders}} WHERE for_dump)
SELECT order_id, line_pos AS record_pos, 'line' AS record_type,
       variant_id, sku AS barcode, quantity, unit_price
FROM dumped JOIN {{catalog_lines}} USING (seq)
UNION ALL BY NAME
SELECT order_id, coalesce(len(lines), 0) AS record_pos, 'header' AS record_type,
       name, created_at, fulfillment_status, currency, subtotal, total_tax, tags_raw,
       ship_to.country AS ship_to_country
FROM dumped
