SELECT * EXCLUDE (seq)
FROM {{header_invoice_rows}}
WHERE seq IN (SELECT seq FROM {{due_orders}}
              WHERE created_at > TIMESTAMPTZ '2025-01-29 18:00:00+00'
                  AND is_open AND NOT is_invoiced)
