-- The invoice rows of every fetched copy, as first ordered.
SELECT
    seq, order_id, line_pos, order_number, order_date, financial_status, fulfillment_status,
    if(line_pos = 0, currency, NULL) AS currency,
    if(line_pos = 0, coalesce(subtotal, 0), 0) AS subtotal,
    if(line_pos = 0, coalesce(total_discounts, 0), 0) AS merchandise_discounts,
    if(line_pos = 0, coalesce(total_tax, 0), 0) AS total_tax,
    if(line_pos = 0, coalesce(total_shipping, 0), 0) AS shipping_charged,
    if(line_pos = 0, shipping_discounts, 0) AS shipping_discounts,
    if(line_pos = 0, shipping_tax, 0) AS shipping_tax,
    0 AS vat_amount, 0 AS vat_rate, sku, coalesce(quantity, 0) AS quantity,
    coalesce(unit_price, 0) AS unit_price, line_tax, line_discounts, duties
FROM {{order_facts}} JOIN {{order_lines}} USING (seq)
