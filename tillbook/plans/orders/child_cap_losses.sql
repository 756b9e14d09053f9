SELECT
    order_id,
    greatest(len(lines) - 100, 0) AS lines_cut,
    greatest(len(transactions) - 10, 0) AS transactions_cut,
    coalesce(cut.net, 0) AS subtotal_lost,
    coalesce(list_sum(flatten([t.fees FOR t IN transactions[11:] IF t.status = 'SUCCESS'])), 0)
        AS fees_lost
FROM {{current_orders}}
LEFT JOIN (SELECT seq, sum(net) AS net FROM {{order_lines}}
           WHERE line_pos >= 100 AND current_quantity > 0 GROUP BY seq) AS cut USING (seq)
WHERE lines_cut + transactions_cut > 0
