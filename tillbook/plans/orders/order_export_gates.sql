SELECT
    order_id,
    CASE WHEN is_reship THEN 'reship'
         WHEN financial_status IS DISTINCT FROM 'PAID' THEN 'unpaid'
         WHEN fulfillment_status IS DISTINCT FROM 'UNFULFILLED' THEN 'fulfillment'
         WHEN is_invoiced THEN 'tagged'
         ELSE 'ready' END AS invoice_gate,
    CASE WHEN cancelled_at IS NOT NULL THEN 'cancelled'
         WHEN NOT maybe_paid THEN 'unpaid'
         WHEN shipping_state NOT IN ('', 'fulfilled') THEN 'fulfillment'
         WHEN tag_text LIKE '%Accounting%' THEN 'tagged'
         ELSE 'ready' END AS accounting_gate,
    CASE WHEN cancelled_at IS NOT NULL THEN 'cancelled'
         WHEN NOT maybe_paid THEN 'unpaid'
         WHEN shipping_state NOT IN ('', 'unfulfilled') THEN 'fulfillment'
         WHEN tag_text LIKE '%Picking%' THEN 'tagged'
         ELSE 'ready' END AS picking_gate,
    CASE WHEN cancelled_at IS NOT NULL THEN 'cancelled'
         WHEN financial_status IS DISTINCT FROM 'paid' THEN 'unpaid'
         WHEN tag_text LIKE '%Downloaded%' THEN 'tagged'
         ELSE 'ready' END AS dump_gate
FROM {{order_facts}}
WHERE is_current
