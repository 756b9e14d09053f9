SELECT
    order_number, coalesce(charge_count, 0) AS charge_count, charged, invoice_amount,
    CASE WHEN entries IS NULL THEN 'awaiting_invoice' WHEN charged IS NULL THEN 'awaiting_charge'
         WHEN charged = invoice_amount THEN 'matched' ELSE 'differs' END AS status
FROM {{order_charges}} FULL JOIN {{ledger_account_extract}} USING (order_number)
