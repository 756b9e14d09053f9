SELECT
    payout_id, count(txn_id) AS txn_count,
    coalesce(charges, 0) - coalesce(sum(amount) FILTER (type = 'CHARGE'), 0) AS charges_gap,
    coalesce(fees, 0) - coalesce(sum(fee) FILTER (type = 'CHARGE'), 0) AS fees_gap,
    coalesce(refunds, 0) - coalesce(sum(amount) FILTER (type = 'REFUND'), 0) AS refunds_gap,
    p.net - coalesce(retried, 0) - coalesce(sum(t.net), 0) AS net_gap,
    charges_gap = 0 AND fees_gap = 0 AND refunds_gap = 0 AND net_gap = 0 AS balanced
FROM payouts AS p LEFT JOIN (FROM {{distinct_txns}} WHERE type <> 'TRANSFER') AS t USING (payout_id)
GROUP BY payout_id, charges, fees, refunds, p.net, retried
