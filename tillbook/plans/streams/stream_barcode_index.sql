SELECT barcode, merged.inventory_item_id, max(seq) AS source_seq, count(seq) AS variants_seen
FROM {{barcode_index_refresh}} AS merged LEFT JOIN {{coded_variants}} USING (barcode)
GROUP BY barcode, merged.inventory_item_id
