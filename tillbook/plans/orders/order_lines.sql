-- The lines of every fetched copy, with their sums.
SELECT
    seq, line_pos, line.variant_id, line.variant, line.quantity, line.unit_price, line.taxes,
    coalesce(line.current_quantity, 0) AS current_quantity,
    CASE WHEN line.variant IS NULL THEN 'Unavailable' ELSE line.variant.barcode END AS sku,
    coalesce(list_sum([tax.price FOR tax IN line.taxes]), 0) AS line_tax,
    coalesce(list_sum(line.discounts), 0) AS line_discounts,
    coalesce(list_sum(line.duties), 0) AS duties,
    coalesce(line.unit_price * line.current_quantity, 0) - line_discounts AS net
FROM (SELECT seq, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_pos
      FROM shop_orders)
