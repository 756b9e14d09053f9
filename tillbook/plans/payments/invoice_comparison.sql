WITH last_of_type AS (
    SELECT coalesce(order_number, 'N/A') AS number, type, coalesce(amount, 0) AS amount
    FROM {{period_txns}} LEFT JOIN {{refund_attribution}} USING (txn_id)
    WHERE type = 'CHARGE' OR status = 'auth_release'
    QUALIFY row_number() OVER (
        PARTITION BY number, type ORDER BY payout_seq DESC, seq DESC, txn_id DESC) = 1
)
SELECT
    charge.number AS order_number,
    charge.amount AS original_amount,
    coalesce(-abs(released.amount), 0) AS auth_release_amount,
    original_amount + auth_release_amount AS total_amount,
    coalesce(invoice.invoice_amount, 0) AS invoice_amount,
    total_amount - coalesce(invoice.invoice_amount, 0) AS difference,
    invoice_number
FROM last_of_type AS charge
LEFT JOIN last_of_type AS released ON released.number = charge.number AND released.type = 'REFUND'
LEFT JOIN {{ledger_account_extract}} AS invoice ON invoice.order_number = charge.number
WHERE charge.type = 'CHARGE'
