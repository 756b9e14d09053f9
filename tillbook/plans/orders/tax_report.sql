SELECT
    strftime(order_date, '%Y-%m') AS tax_month, currency,
    lower(coalesce(entry.title, '')) AS title, coalesce(entry.rate, 0) AS rate,
    lower(coalesce(entry.title, '')) = 'vat' AS is_vat,
    count(*) AS tax_lines, coalesce(sum(entry.price), 0) AS tax, sum(net) AS taxable
FROM (SELECT order_date, currency, net, unnest(taxes) AS entry
      FROM {{order_facts}} JOIN {{order_lines}} USING (seq)
      WHERE is_current AND is_sale AND current_quantity > 0)
GROUP BY ALL
