SELECT
    order_number, coalesce(invoice_amount, 0) AS invoice_amount,
    trim(invoice_number, {{white_space}}) AS invoice_number,
    count(*) OVER (PARTITION BY order_number) AS entries
FROM ledger_entries
WHERE customer_no = 120 AND order_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY seq) = 1
