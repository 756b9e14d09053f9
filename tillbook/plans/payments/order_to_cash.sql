SELECT
    order_id, replace(o.name, '#', '') AS order_number, o.currency,
    coalesce(sum(amount) FILTER (type = 'CHARGE'), 0) AS charged,
    coalesce(sum(amount) FILTER (type = 'REFUND'), 0) AS refunded,
    coalesce(sum(fee), 0) AS fees,
    coalesce(sum(t.net) FILTER (status = 'PAID'), 0) AS paid_out,
    coalesce(sum(t.net), 0) - paid_out AS outstanding,
    min(issued_date - created_date) FILTER (status = 'PAID' AND type = 'CHARGE') AS days_to_payout,
    invoice_amount
FROM {{current_orders}} AS o
LEFT JOIN {{numbered_orders}} AS owner USING (order_id)
LEFT JOIN {{distinct_txns}} AS t ON t.order_number = owner.order_number
LEFT JOIN payouts USING (payout_id)
LEFT JOIN {{ledger_account_extract}} AS invoice ON invoice.order_number = owner.order_number
GROUP BY order_id, o.name, o.currency, invoice_amount
