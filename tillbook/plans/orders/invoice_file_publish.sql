WITH printed AS (
    SELECT
        row_number() OVER (ORDER BY seq, line_pos) AS line_no,
        list_value(UNPACK(COLUMNS(* EXCLUDE (seq, order_id, line_pos))::VARCHAR)) AS cells
    FROM (SELECT * REPLACE ('0.00' AS vat_amount, '0.00' AS vat_rate) FROM {{invoice_rows}})
    WHERE seq IN (SELECT seq FROM {{due_orders}} WHERE for_invoicing)
)
SELECT line_no, array_to_string([
    if(regexp_matches(cell, '[",\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
    FOR cell IN cells
], ',') AS line
FROM printed
UNION ALL
SELECT 0, 'Order Number,Order Date,Financial Status,Fulfillment Status,Currency,Subtotal Price,'
    || 'Total Merchandise Discounts,Total Tax,Total Shipping Charged,Total Shipping Discounts,'
    || 'Total Shipping Tax,Total VAT Amount,VAT Rate,SKU,Quantity,Line Item Price,Line Item Tax,'
    || 'Discount Allocations,Duties,Transaction Fee'
WHERE NOT EXISTS (FROM {{list_entries}} WHERE list_name = 'holidays' AND entry = '2025-02-04')
