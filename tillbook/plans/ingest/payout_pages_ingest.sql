SELECT
    r ->> 'id' AS payout_id, (r ->> 'issuedAt')::TIMESTAMPTZ AS issued_at,
    left(r ->> 'issuedAt', 10)::DATE AS issued_date, r ->> 'status' AS status,
    (r ->> '$.net.amount')::DECIMAL AS net, r ->> '$.net.currencyCode' AS currency,
    (r ->> '$.summary.chargesGross.amount')::DECIMAL AS charges,
    (r ->> '$.summary.refundsFeeGross.amount')::DECIMAL AS refunds,
    (r ->> '$.summary.adjustmentsGross.amount')::DECIMAL AS adjustments,
    (r ->> '$.summary.reservedFundsGross.amount')::DECIMAL AS reserved_funds,
    (r ->> '$.summary.chargesFee.amount')::DECIMAL AS fees,
    (r ->> '$.summary.retriedPayoutsGross.amount')::DECIMAL AS retried
FROM {{page_records}}
WHERE kind = 'payouts' AND payout_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payout_id ORDER BY file_id DESC, record_pos DESC) = 1
