WITH runs AS (
    SELECT day::DATE AS run_date, (day + INTERVAL 18 HOUR) AT TIME ZONE 'UTC' AS run_at
    FROM generate_series(TIMESTAMP '2024-12-16', TIMESTAMP '2025-02-04', INTERVAL 1 DAY) AS d(day)
    WHERE strftime(day, '%Y-%m-%d')
        NOT IN (SELECT entry FROM {{list_entries}} WHERE list_name = 'holidays')
), seen AS (
    SELECT run_date, run_at, max(seq) AS seq
    FROM runs JOIN shop_orders ON fetched_at <= run_at
    GROUP BY run_date, run_at, order_id
)
SELECT
    order_id, run_date, seq AS copy_seq,
    coalesce(len([l FOR l IN lines IF l.current_quantity <> 0]), 0) AS invoice_rows,
    active_net AS subtotal
FROM seen JOIN {{order_facts}} USING (seq)
WHERE created_at > run_at - INTERVAL 144 HOUR AND is_open AND NOT is_invoiced AND NOT is_reship
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_date) = 1
