-- Each transaction's matching refunds in search order, up to the one that ends the search.
SELECT
    txn_id, r.*, row_number() OVER search AS refund_no,
    origin = 'order' AND coalesce(len(lines), 0) + coalesce(len(shipping_lines), 0) = 0 AS is_manual
FROM {{refund_claims}} AS c
JOIN (SELECT DISTINCT * FROM order_refunds WHERE origin IN ('return', 'order')) AS r
    ON r.order_id = c.order_id AND r.total = c.target
WINDOW search AS (PARTITION BY txn_id ORDER BY origin DESC, return_pos, refund_pos)
QUALIFY coalesce(
    bool_and(is_manual) OVER (search ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
