WITH numbers AS (
    SELECT seq, file_kind, f[1] AS entity_id, [
        if(regexp_full_match(cell, '[+-]?[0-9]{1,9}([.][0-9]{1,4})?'),
           TRY_CAST(cell AS DECIMAL(19, 4)), 0)
        FOR cell IN list_resize(f, width)] AS n
    FROM {{legacy_records}}
    WHERE len(f) <= width AND f[1] IS NOT NULL
)
SELECT
    entity_id, n[6] AS grand_total, coalesce(lines, 0) AS item_lines,
    coalesce(itemised, 0) AS items_total, coalesce(paid, 0) AS paid_total,
    grand_total - items_total - n[8] - n[9] AS items_gap, grand_total - paid_total AS payment_gap
FROM numbers
LEFT JOIN (SELECT entity_id, count(*) AS lines, round(sum(n[3] * n[4]), 4) AS itemised
           FROM numbers WHERE file_kind = 'order_items' GROUP BY entity_id) USING (entity_id)
LEFT JOIN (SELECT entity_id, sum(n[3]) AS paid
           FROM numbers WHERE file_kind = 'payments' GROUP BY entity_id) USING (entity_id)
WHERE file_kind = 'orders'
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY seq) = 1
