SELECT
    r ->> 'id' AS txn_id, left(r ->> 'transactionDate', 10)::DATE AS txn_date, r ->> 'type' AS type,
    r ->> '$.associatedOrder.name' AS order_name, r ->> '$.associatedPayout.id' AS payout_id,
    (r ->> '$.amount.amount')::DECIMAL AS amount, (r ->> '$.fee.amount')::DECIMAL AS fee,
    (r ->> '$.net.amount')::DECIMAL AS net
FROM {{page_records}}
WHERE kind = 'balance_txns' AND txn_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY file_id DESC, record_pos DESC) = 1
