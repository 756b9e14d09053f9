-- Every fetched copy with its totals and with what the export rules ask about it.
SELECT
    o.*,
    o.seq = max(o.seq) OVER (PARTITION BY order_id) AS is_current,
    replace(name, '#', '') AS order_number,
    created_date AS order_date,
    coalesce(active.units, 0) AS active_units,
    coalesce(active.net, 0) AS active_net,
    coalesce(active.discounts, 0) AS active_discounts,
    coalesce(active.tax, 0) AS active_tax,
    coalesce(list_sum([s.price FOR s IN shipping_lines]), 0) AS shipping_price,
    coalesce(list_sum(flatten([s.taxes FOR s IN shipping_lines])), 0) AS shipping_tax,
    coalesce(list_sum(flatten([s.discounts FOR s IN shipping_lines])), 0) AS shipping_discounts,
    coalesce(list_sum(flatten([t.fees FOR t IN transactions IF t.status = 'SUCCESS'])), 0) AS fees,
    coalesce(len([t FOR t IN tags IF starts_with(t, 'reship')]) > 0, false) AS is_reship,
    coalesce(list_contains(tags, 'Invoicing'), false) AS is_invoiced,
    coalesce(financial_status = 'PAID' AND fulfillment_status = 'UNFULFILLED', false) AS is_open,
    cancelled_at IS NULL AND lower(financial_status) = 'paid' AS is_sale,
    lower(coalesce(financial_status, '')) IN ('', 'paid') AS maybe_paid,
    lower(coalesce(fulfillment_status, '')) AS shipping_state,
    coalesce(tags_raw, '') AS tag_text
FROM shop_orders AS o
LEFT JOIN (
    SELECT seq, sum(current_quantity) AS units, sum(net) AS net,
           sum(line_discounts) AS discounts, sum(line_tax) AS tax
    FROM {{order_lines}}
    WHERE current_quantity > 0
    GROUP BY seq
) AS active USING (seq)
