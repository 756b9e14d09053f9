WITH served AS (
    SELECT
        order_id, line_pos, sku, pick.quantity, greatest(stock.quantity, 0) AS on_hand,
        sum(pick.quantity) OVER (PARTITION BY sku ORDER BY created_at, order_id, line_pos) AS wanted
    FROM {{picking_list_export}} AS pick
    JOIN {{current_orders}} USING (order_id)
    LEFT JOIN {{stream_stock_files}} AS stock ON barcode = sku AND barcode <> 'Unavailable'
    WHERE pick.quantity > 0
)
SELECT * EXCLUDE (wanted),
       least(wanted, on_hand) - least(wanted - quantity, on_hand) AS allocated,
       quantity - allocated AS shortage
FROM served
