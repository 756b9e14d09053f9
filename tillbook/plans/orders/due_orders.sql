-- Current orders, and whether each is due for each export at the default run time.
SELECT
    *,
    created_at > TIMESTAMPTZ '2025-01-29 18:00:00+00' AND is_open AND NOT is_invoiced
        AND NOT is_reship
        AND NOT EXISTS (FROM {{list_entries}} WHERE list_name = 'holidays' AND entry = '2025-02-04')
        AS for_invoicing,
    created_at >= TIMESTAMPTZ '2025-02-01 18:00:00+00' AND cancelled_at IS NULL AND maybe_paid
        AND shipping_state IN ('', 'fulfilled') AND tag_text NOT LIKE '%Accounting%'
        AS for_accounting,
    created_at >= TIMESTAMPTZ '2025-02-02 18:00:00+00' AND cancelled_at IS NULL AND maybe_paid
        AND shipping_state IN ('', 'unfulfilled') AND tag_text NOT LIKE '%Picking%'
        AS for_picking,
    created_at >= TIMESTAMPTZ '2025-01-28 18:00:00+00' AND cancelled_at IS NULL
        AND financial_status = 'paid' AND tag_text NOT LIKE '%Downloaded%'
        AS for_dump
FROM {{order_facts}}
WHERE is_current
