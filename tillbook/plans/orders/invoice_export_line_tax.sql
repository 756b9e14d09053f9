SELECT * EXCLUDE (seq) REPLACE (total_tax - shipping_tax AS total_tax)
FROM {{invoice_rows}}
WHERE seq IN (SELECT seq FROM {{due_orders}}
              WHERE created_at > TIMESTAMPTZ '2025-02-03 18:00:00+00' AND NOT is_reship)
