WITH runs AS (
    SELECT run_time
    FROM unnest(['2025-02-02 18:00+00', '2025-02-03 18:00+00', '2025-02-04 18:00+00',
                 '2025-02-04 19:00+00']) AS written(text),
         (SELECT strptime(text, '%Y-%m-%d %H:%M%z') AS run_time)
    WHERE left(text, 10) NOT IN (SELECT entry FROM {{list_entries}} WHERE list_name = 'holidays')
), listed AS (
    SELECT
        (SELECT min(run_time) FROM runs WHERE run_time >= landed_at) AS merged_at,
        r ->> 'id' AS order_id, landed_at, file_id, record_pos, r, r ->> '$.tags[*]' AS tags,
        [{'units': (line ->> 'currentQuantity')::BIGINT,
          'price': coalesce((line ->> 'originalUnitPrice')::DECIMAL, 0),
          'off': coalesce(list_sum(
              (line ->> '$.discountAllocations[*].allocatedAmount.amount')::DECIMAL[]), 0)}
         FOR line IN json_extract(r, '$.lineItems.edges[*].node')] AS lines
    FROM {{page_records}} SEMI JOIN (FROM {{landed_page_check}} WHERE verdict = 'ok') USING (file_id)
    WHERE kind = 'orders_graphql' AND order_id IS NOT NULL
), versions AS (
    SELECT order_id, NULL AS merged_at, fetched_at, created_at,
           is_open AND NOT is_invoiced AND NOT is_reship AS is_ready,
           len([l FOR l IN lines IF l.current_quantity <> 0]) AS line_count, active_net AS net
    FROM {{order_facts}} WHERE is_current
    UNION ALL
    (SELECT order_id, merged_at, landed_at, (r ->> 'createdAt')::TIMESTAMPTZ,
            (r ->> 'displayFinancialStatus') = 'PAID'
                AND (r ->> 'displayFulfillmentStatus') = 'UNFULFILLED'
                AND len([t FOR t IN tags IF t = 'Invoicing' OR starts_with(t, 'reship')]) = 0,
            len([l FOR l IN lines IF l.units <> 0]),
            list_sum([l.units * l.price - l.off FOR l IN lines IF l.units > 0])
     FROM listed WHERE merged_at IS NOT NULL
     QUALIFY row_number() OVER (
         PARTITION BY order_id, merged_at ORDER BY landed_at DESC, file_id DESC, record_pos DESC) = 1)
), seen AS (
    SELECT
        *,
        count(*) OVER known AS version_count, bool_or(merged_at = run_time) OVER known AS is_incoming,
        is_ready AND created_at > run_time - INTERVAL 6 DAY AND created_at <= run_time AS is_picked
    FROM runs JOIN versions ON merged_at IS NULL OR merged_at <= run_time
    WINDOW known AS (PARTITION BY run_time, order_id)
    QUALIFY row_number() OVER (known ORDER BY fetched_at DESC, merged_at NULLS FIRST) = 1
), judged AS (
    SELECT *, run_time = min(run_time) FILTER (is_picked) OVER (PARTITION BY order_id) AS is_sent
    FROM seen
)
SELECT
    run_time,
    count(*) FILTER (is_incoming AND version_count = 1) AS inserted,
    count(*) FILTER (merged_at = run_time AND version_count > 1) AS updated,
    count(*) FILTER (is_incoming AND merged_at IS DISTINCT FROM run_time) AS stale,
    count(order_id) AS stored_orders,
    count(*) FILTER (is_picked AND NOT is_sent) AS held, count(*) FILTER (is_sent) AS delivered,
    coalesce(sum(line_count) FILTER (is_sent), 0) AS invoice_rows,
    coalesce(sum(net) FILTER (is_sent), 0) AS subtotal
FROM runs LEFT JOIN judged USING (run_time)
GROUP BY run_time
