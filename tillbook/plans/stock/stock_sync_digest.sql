SELECT
    raw.file_name, max(raw.dropped_at) AS dropped_at, count(*) AS total_rows,
    count(*) FILTER (is_known) AS matched_rows,
    count(*) FILTER (NOT is_known) AS unknown_rows,
    count(*) FILTER (is_known IS NULL) AS rejected_rows,
    count(DISTINCT typed.barcode) FILTER (NOT is_known) AS unknown_barcodes,
    unknown_rows > 0 AS notify
FROM stock_feed AS raw LEFT JOIN {{valid_feed}} AS typed USING (seq)
GROUP BY raw.file_name
