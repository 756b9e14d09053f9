SELECT
    txn_id, payout_id, strftime(txn_date, '%m/%d/%Y') AS txn_date, type,
    coalesce(order_number, 'N/A') AS order_number, coalesce(amount, 0) AS amount,
    coalesce(fee, 0) AS fee, coalesce(net, 0) AS net, currency,
    split_part(txn_id, '/', -1) AS txn_short_id
FROM {{period_txns}}
