WITH documents AS (
    SELECT subject_id AS order_id, found -> '$.returns.edges[*]' AS returned,
           found -> '$.refunds[*]' AS refunds
    FROM {{landed_pages}}
    WHERE kind = 'refund_document' AND http_status = 200 AND subject_id IS NOT NULL
        AND json_type(found) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY file_id DESC) = 1
), lists AS (
    SELECT order_id, 'return' AS origin, return_pos,
           [json_extract(edge, 'node') FOR edge IN json_extract(e, '$.node.refunds.edges[*]')]
               AS refunds,
           e ->> '$.node.returnShippingFees[0].amountSet.shopMoney.amount' AS fee
    FROM (SELECT order_id, unnest(returned) AS e, generate_subscripts(returned, 1) - 1 AS return_pos
          FROM documents)
    UNION ALL
    SELECT order_id, 'order', 0, refunds, NULL FROM documents
), listed AS (
    SELECT *, origin = 'order' AS own, r -> '$.refundLineItems.edges' AS lines,
           r -> '$.refundShippingLines.edges' AS carriage
    FROM (SELECT *, unnest(refunds) AS r, generate_subscripts(refunds, 1) - 1 AS refund_pos
          FROM lists)
)
SELECT
    order_id, origin, return_pos, refund_pos, r ->> 'id' AS refund_id,
    if(own, left(r ->> 'createdAt', 10), NULL)::DATE AS created_date,
    if(own, r ->> '$.totalRefundedSet.shopMoney.amount', r ->> '$.totalRefunded.amount')::DECIMAL
        AS total,
    coalesce(json_array_length(lines), 0) AS line_count,
    coalesce(list_sum((lines ->> '$[*].node.quantity')::BIGINT[]), 0) AS units,
    coalesce(list_sum(if(own, lines ->> '$[*].node.subtotalSet.shopMoney.amount',
                         lines ->> '$[*].node.subtotal')::DECIMAL[]), 0) AS subtotal,
    coalesce(list_sum(if(own, lines ->> '$[*].node.totalTaxSet.shopMoney.amount',
                         lines ->> '$[*].node.totalTax')::DECIMAL[]), 0) AS tax,
    coalesce(list_sum((carriage ->> '$[*].node.subtotalAmountSet.shopMoney.amount')::DECIMAL[]), 0)
        AS shipping,
    coalesce(list_sum((carriage ->> '$[*].node.taxAmountSet.shopMoney.amount')::DECIMAL[]), 0)
        AS shipping_tax,
    coalesce(fee::DECIMAL, 0) AS return_fee
FROM listed
