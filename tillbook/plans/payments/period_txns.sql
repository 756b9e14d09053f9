SELECT t.*, p.seq AS payout_seq, p.currency
FROM {{distinct_txns}} AS t JOIN {{period_payouts}} AS p USING (payout_id)
WHERE type <> 'TRANSFER'
