SELECT
    t.*, order_id, abs(coalesce(amount, 0)) AS target,
    list_last([x.amount FOR x IN transactions IF x.kind = 'AUTHORIZATION' AND x.status = 'SUCCESS'])
        - list_last([x.amount FOR x IN transactions IF x.kind = 'CAPTURE' AND x.status = 'SUCCESS'])
        AS uncaptured
FROM {{period_txns}} AS t LEFT JOIN {{numbered_orders}} USING (order_number)
WHERE type = 'REFUND'
