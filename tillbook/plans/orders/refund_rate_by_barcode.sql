WITH ordered AS (
    SELECT variant.barcode AS barcode, sum(quantity) AS units
    FROM {{order_lines}} SEMI JOIN {{current_orders}} USING (seq)
    GROUP BY ALL
), refunded AS (
    SELECT line.variant.barcode AS barcode, sum(line.quantity) AS units
    FROM (SELECT unnest(lines) AS line
          FROM (SELECT DISTINCT * FROM order_refunds WHERE origin = 'order'))
    GROUP BY ALL
)
SELECT
    barcode,
    coalesce(ordered.units, 0) AS ordered_units,
    coalesce(refunded.units, 0) AS refunded_units,
    refunded_units / nullif(ordered_units, 0) AS refund_rate
FROM ordered FULL JOIN refunded USING (barcode)
WHERE trim(barcode, {{white_space}}) <> ''
