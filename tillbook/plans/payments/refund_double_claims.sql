SELECT
    o.order_id, total AS amount, count(DISTINCT txn_id) AS paid_count,
    count(DISTINCT refund_id) AS granted_count, total * (paid_count - granted_count) AS overpaid
FROM {{distinct_txns}} AS t
JOIN {{numbered_orders}} AS o USING (order_number)
JOIN order_refunds AS r ON r.order_id = o.order_id AND total = abs(t.amount)
WHERE type = 'REFUND'
GROUP BY o.order_id, total
HAVING paid_count > granted_count
