WITH invoices AS (
    SELECT order_number, count(*) AS entries, sum(invoice_amount) AS amount
    FROM ledger_entries WHERE customer_no = 120 AND order_number IS NOT NULL
    GROUP BY order_number
)
SELECT
    order_number,
    CASE WHEN entries IS NULL THEN 'not_invoiced'
         WHEN c.charge_count IS NULL THEN 'not_charged'
         WHEN entries > 1 THEN 'several_invoices' END AS problem,
    coalesce(c.charge_count, 0) AS charge_count, coalesce(c.charged, 0) AS charged,
    coalesce(entries, 0) AS invoice_count, coalesce(amount, 0) AS invoiced,
    order_number IN (SELECT order_number FROM ledger_entries
                     WHERE customer_no IS DISTINCT FROM 120 AND order_number IS NOT NULL)
        AS other_account
FROM {{order_charges}} AS c FULL JOIN invoices USING (order_number)
WHERE problem IS NOT NULL
