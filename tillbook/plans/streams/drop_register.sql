-- The register of stream_stock_inbox, without the names in the archive.
WITH drops AS (
    SELECT file_name, row_number() OVER (ORDER BY min(seq)) AS drop_no, max(dropped_at) AS dropped_at
    FROM stock_feed GROUP BY file_name
), levels AS (
    SELECT drop_no, barcode, quantity, drops.dropped_at,
           max({'at': drops.dropped_at, 'no': drop_no, 'quantity': quantity}) OVER (
               PARTITION BY barcode ORDER BY drop_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM {{file_levels}} JOIN drops USING (file_name)
), judged AS (
    SELECT *, CASE WHEN held.at > dropped_at THEN 'stale' WHEN held IS NULL THEN 'added'
                   WHEN held.quantity <> quantity THEN 'changed' ELSE 'unchanged' END AS outcome
    FROM levels
)
SELECT
    d.drop_no, d.dropped_at,
    (SELECT count(*) FROM {{valid_feed}} WHERE file_name = d.file_name) AS valid_rows,
    count(*) FILTER (outcome = 'stale') AS stale, count(*) FILTER (outcome = 'added') AS added,
    count(*) FILTER (outcome = 'changed') AS changed,
    count(*) FILTER (outcome = 'unchanged') AS unchanged,
    (SELECT count(DISTINCT inventory_item_id) FROM judged JOIN catalog_variants USING (barcode)
     WHERE drop_no = d.drop_no AND outcome <> 'stale') AS items_set,
    (SELECT coalesce(sum(quantity::HUGEINT - coalesce(held.quantity, 0)), 0) FROM judged
     WHERE drop_no <= d.drop_no AND outcome <> 'stale') AS stored_units
FROM drops AS d LEFT JOIN judged USING (drop_no)
GROUP BY d.drop_no, d.dropped_at, d.file_name
