SELECT
    currency, order_date, count(*) AS order_count, sum(active_units) AS units,
    sum(active_net) AS subtotal, sum(active_discounts) AS discounts,
    sum(active_tax + shipping_tax) AS tax,
    sum(coalesce(total_shipping, 0) - shipping_discounts) AS shipping, sum(fees) AS fees,
    sum(sum(active_net)) OVER (
        PARTITION BY currency, strftime(order_date, '%Y-%m') ORDER BY order_date) AS month_to_date
FROM {{order_facts}}
WHERE is_current AND is_sale
GROUP BY currency, order_date
