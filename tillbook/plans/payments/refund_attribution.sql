SELECT
    txn_id, target, c.order_id,
    CASE WHEN c.order_id IS NULL THEN 'no_order'
         WHEN count(refund_no) > 0 THEN any_value(origin)
         WHEN uncaptured = target THEN 'auth_release'
         ELSE 'unmatched' END AS status,
    count(refund_no) AS refund_count,
    arg_max(refund_id, refund_no) AS refund_id
FROM {{refund_claims}} AS c LEFT JOIN {{refunds_taken}} USING (txn_id)
GROUP BY txn_id, target, c.order_id, uncaptured
