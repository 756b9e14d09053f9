SELECT
    *,
    trim(barcode, {{white_space}}) AS code,
    CASE WHEN barcode IS NULL AND quantity IS NULL THEN 'empty_line'
         WHEN barcode IS NULL OR quantity IS NULL THEN 'short_row'
         WHEN regexp_full_match(trim(quantity, {{white_space}}), '[+-]?[0-9]{1,18}') THEN 'valid'
         ELSE 'bad_quantity' END AS verdict,
    TRY_CAST(trim(quantity, {{white_space}}) AS BIGINT) AS units,
    max(dropped_at) OVER (PARTITION BY file_name) AS file_time
FROM stock_feed
