SELECT seq AS feed_seq, file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY seq) - 1 AS report_pos, barcode, quantity
FROM {{valid_feed}}
WHERE NOT is_known
