WITH grants AS (
    SELECT order_id, replace(name, '#', '') AS number, max(total) AS total
    FROM order_refunds LEFT JOIN {{current_orders}} USING (order_id)
    WHERE total > 0
    GROUP BY order_id, name, refund_id
), releases AS (
    SELECT replace(name, '#', '') AS number,
           [t.amount FOR t IN transactions IF t.status = 'SUCCESS' AND t.kind = 'AUTHORIZATION'][-1]
           - [t.amount FOR t IN transactions IF t.status = 'SUCCESS' AND t.kind = 'CAPTURE'][-1]
           AS total
    FROM {{current_orders}}
    EXCEPT SELECT number, total FROM grants
), payments AS (
    SELECT order_number AS number, count(*) AS payments, sum(abs(amount)) AS paid_back
    FROM {{distinct_txns}} ANTI JOIN releases ON number = order_number AND total = abs(amount)
    WHERE type = 'REFUND' AND amount IS NOT NULL
    GROUP BY order_number
)
SELECT
    min(order_id) AS order_id, count(*) AS granted_count, sum(total) AS granted,
    coalesce(max(payments), 0) AS paid_count, coalesce(max(paid_back), 0) AS paid,
    granted - paid AS owed,
    CASE WHEN number IS NULL THEN 'unknown_order' WHEN paid_count = 0 THEN 'unpaid'
         WHEN owed > 0.01 * paid_count THEN 'partly_paid' ELSE 'near_miss' END AS status
FROM grants LEFT JOIN payments USING (number)
GROUP BY number, if(number IS NULL, grants.order_id, NULL)
HAVING owed <> 0 AND owed >= -0.01 * paid_count
