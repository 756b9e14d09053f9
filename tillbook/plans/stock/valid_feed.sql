SELECT
    seq, file_name, dropped_at, file_time, code AS barcode, units AS quantity,
    code IN (SELECT barcode FROM catalog_variants WHERE barcode <> '') AS is_known
FROM {{checked_feed}}
WHERE verdict = 'valid'
