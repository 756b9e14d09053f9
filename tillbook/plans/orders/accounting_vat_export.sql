SELECT
    order_id, line_pos, order_number, order_date, financial_status, fulfillment_status,
    if(line_pos = 0, currency, NULL) AS currency,
    if(line_pos = 0, subtotal, NULL) AS subtotal,
    if(line_pos = 0, total_discounts, NULL) AS total_discounts,
    if(line_pos = 0, total_tax, NULL) AS total_tax,
    if(line_pos = 0, shipping_price, NULL) AS shipping_charged,
    if(line_pos = 0, shipping_tax, NULL) AS shipping_tax,
    if(line_pos = 0, coalesce(list_sum([t.price FOR t IN vat]), 0), NULL) AS vat_amount,
    if(line_pos = 0, coalesce(list_last([t.rate FOR t IN vat IF t.rate IS NOT NULL]), 0), NULL)
        AS vat_rate,
    sku, quantity, unit_price, line_tax, line_discounts, duties
FROM {{due_orders}}
JOIN (SELECT *, [t FOR t IN taxes IF lower(t.title) = 'vat'] AS vat FROM {{catalog_lines}})
    USING (seq)
WHERE for_accounting
