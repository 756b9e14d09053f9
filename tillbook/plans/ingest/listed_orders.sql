WITH listed AS (
    SELECT *, r -> '$.lineItems.edges' AS lines FROM {{page_records}} WHERE kind = 'orders_graphql'
)
SELECT
    file_id, record_pos, r ->> 'id' AS order_id, r ->> 'name' AS name,
    (r ->> 'createdAt')::TIMESTAMPTZ AS created_at,
    r ->> 'displayFinancialStatus' AS financial_status,
    r ->> 'displayFulfillmentStatus' AS fulfillment_status, r ->> 'currencyCode' AS currency,
    (r ->> 'subtotalPrice')::DECIMAL AS subtotal, (r ->> 'totalTax')::DECIMAL AS total_tax,
    (r ->> 'totalShippingPrice')::DECIMAL AS total_shipping,
    coalesce(json_array_length(r, '$.tags'), 0) AS tag_count,
    coalesce(json_array_length(lines), 0) AS line_count,
    line_count - coalesce(list_count(lines ->> '$[*].node.variant'), 0) AS missing_variants,
    coalesce(list_sum((lines ->> '$[*].node.currentQuantity')::BIGINT[]), 0) AS current_units,
    coalesce(list_sum((lines ->> '$[*].node.taxLines[*].price')::DECIMAL[]), 0) AS line_tax,
    coalesce(list_sum(
        (lines ->> '$[*].node.discountAllocations[*].allocatedAmount.amount')::DECIMAL[]), 0)
        AS line_discounts,
    coalesce(list_sum((lines ->> '$[*].node.duties[*].price.shopMoney.amount')::DECIMAL[]), 0)
        AS duties,
    coalesce(list_sum((r ->> '$.shippingLines.nodes[*].taxLines[*].price')::DECIMAL[]), 0)
        AS shipping_tax,
    coalesce(list_sum((r ->> '$.transactions[*].fees[*].amount.amount')::DECIMAL[]), 0) AS fees
FROM listed
