WITH taken AS {{refunds_taken}}, parts AS (
    SELECT
        txn_id, origin, created_date, refund_no, line_no,
        if(line_no = 1, total, 0) AS refund_amount,
        if(line.variant IS NULL, 'N/A', line.variant.barcode) AS upc,
        line.sku, line.quantity, line.subtotal, line.tax,
        if(line_no = 1, list_sum([s.subtotal FOR s IN shipping_lines]), 0) AS shipping,
        if(line_no = 1, list_sum([s.tax FOR s IN shipping_lines]), 0) AS shipping_tax,
        if(line_no = 1 AND origin = 'return', return_fees[1], 0) AS return_fee
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM taken)
    UNION ALL BY NAME
    SELECT txn_id, origin, created_date, refund_no,
           total AS refund_amount, 'Manual Refund' AS upc, 'N/A' AS sku, total AS subtotal
    FROM taken WHERE is_manual
    UNION ALL BY NAME
    SELECT txn_id, target AS refund_amount, 'Auth Release' AS upc, 'N/A' AS sku, target AS subtotal
    FROM {{refund_attribution}} WHERE status = 'auth_release'
)
SELECT
    txn_id, row_number() OVER (PARTITION BY txn_id ORDER BY refund_no, line_no) - 1 AS row_pos,
    order_number, right(payout_id, 10) AS payout_short_id,
    strftime(if(origin = 'order', created_date, txn_date), '%m/%d/%Y') AS refund_date,
    -abs(refund_amount) AS refund_amount, upc, sku, coalesce(quantity, 0) AS quantity,
    -abs(coalesce(subtotal, 0)) AS subtotal, -abs(coalesce(tax, 0)) AS tax,
    -abs(coalesce(shipping, 0)) AS shipping, -abs(coalesce(shipping_tax, 0)) AS shipping_tax,
    coalesce(return_fee, 0) AS return_fee, split_part(txn_id, '/', -1) AS txn_short_id
FROM parts JOIN {{period_txns}} USING (txn_id)
