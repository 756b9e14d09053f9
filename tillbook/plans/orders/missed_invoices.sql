SELECT
    order_id, name, created_date,
    CASE WHEN lower(fulfillment_status) NOT IN ('', 'unfulfilled') THEN 'fulfillment'
         WHEN is_recent THEN 'status_spelling' ELSE 'too_old' END AS obstacle,
    is_recent AND lower(fulfillment_status) IS DISTINCT FROM 'fulfilled' AS may_still_export
FROM (SELECT *, created_at > TIMESTAMPTZ '2025-01-29 18:00:00+00' AS is_recent FROM {{due_orders}})
ANTI JOIN {{ledger_account_extract}} USING (order_number)
WHERE is_sale AND NOT is_reship AND NOT is_invoiced AND NOT (is_open AND is_recent)
