SELECT * RENAME (seq AS copy_seq)
FROM {{invoice_rows}}
WHERE seq IN (
    SELECT min(seq) FROM {{order_facts}}
    WHERE is_open AND NOT is_invoiced AND NOT is_reship
        AND created_at > fetched_at - INTERVAL 144 HOUR
    GROUP BY order_id
)
