SELECT
    order_id,
    active_net AS computed_subtotal,
    active_discounts + shipping_discounts AS computed_discounts,
    active_tax + shipping_tax AS computed_tax,
    shipping_price AS computed_shipping,
    coalesce(subtotal, 0) - computed_subtotal AS subtotal_gap,
    coalesce(total_discounts, 0) - computed_discounts AS discounts_gap,
    coalesce(total_tax, 0) - computed_tax AS tax_gap,
    coalesce(total_shipping, 0) - computed_shipping AS shipping_gap,
    seq IN (SELECT seq FROM {{order_lines}} WHERE current_quantity <> coalesce(quantity, 0))
        AS edited
FROM {{order_facts}}
WHERE is_current AND (subtotal_gap <> 0 OR discounts_gap <> 0 OR tax_gap <> 0 OR shipping_gap <> 0)
