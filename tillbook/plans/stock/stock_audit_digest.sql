SELECT *, count(*) FILTER (section = 'zero') OVER () AS zeroed_count,
       zeroed_count > 0 AS high_priority
FROM (
    SELECT
        action AS section, row_number() OVER (PARTITION BY action ORDER BY seq) AS line_no,
        concat('SKU: ', sku, ', Barcode: ', barcode, ', ',
               if(action = 'zero', 'Original', 'Inventory'), ' Quantity: ', inventory_quantity)
            AS message
    FROM {{orphans}}
    UNION ALL
    SELECT DISTINCT 'summary', 0, file_name FROM {{snapshot_barcodes}}
)
