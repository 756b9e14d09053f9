-- The invoice rows of every fetched copy, as it stands after edits.
SELECT
    seq, order_id, line_pos, order_number, order_date, financial_status, fulfillment_status,
    if(is_first, currency, NULL) AS currency,
    if(is_first, active_net, 0) AS subtotal,
    if(is_first, active_discounts, 0) AS merchandise_discounts,
    if(is_first, active_tax + shipping_tax, 0) AS total_tax,
    if(is_first, coalesce(total_shipping, 0), 0) AS shipping_charged,
    if(is_first, shipping_discounts, 0) AS shipping_discounts,
    if(is_first, shipping_tax, 0) AS shipping_tax,
    0 AS vat_amount, 0 AS vat_rate, sku, current_quantity AS quantity,
    coalesce(unit_price, 0) AS unit_price, line_tax, line_discounts, duties,
    if(is_first, fees, 0) AS transaction_fee
FROM {{order_facts}}
JOIN (SELECT *, line_pos = min(line_pos) OVER (PARTITION BY seq) AS is_first
      FROM {{order_lines}} WHERE current_quantity <> 0) USING (seq)
