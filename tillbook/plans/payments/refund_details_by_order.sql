SELECT
    row_number() OVER (ORDER BY d.order_number, payout_seq, seq, txn_id, row_pos) AS sort_no, d.*
FROM {{refund_details}} AS d JOIN {{period_txns}} USING (txn_id)
