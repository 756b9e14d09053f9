SELECT
    payout_id, strftime(issued_date, '%m/%d/%Y') AS payout_date, right(payout_id, 10) AS short_id,
    status, coalesce(charges, 0) AS charges, coalesce(refunds, 0) AS refunds,
    coalesce(adjustments, 0) AS adjustments, coalesce(reserved_funds, 0) AS reserved_funds,
    coalesce(fees, 0) AS fees, coalesce(retried, 0) AS retried, net AS total, currency,
    coalesce(txns, 0) AS txn_rows, coalesce(details, 0) AS refund_rows
FROM {{period_payouts}}
LEFT JOIN (SELECT payout_id, count(DISTINCT txn_id) AS txns, count(row_pos) AS details
           FROM {{period_txns}} LEFT JOIN {{refund_details}} USING (txn_id)
           GROUP BY payout_id) USING (payout_id)
