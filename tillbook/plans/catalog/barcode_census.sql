SELECT barcode, count(*) AS variant_count, count(*) OVER () AS total_barcodes
FROM {{coded_variants}}
GROUP BY barcode
