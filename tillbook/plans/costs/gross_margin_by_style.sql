WITH styles AS (
    SELECT
        currency, style_color, sum(current_quantity) AS units, sum(net) AS revenue,
        sum(cost * current_quantity) AS cost_of_goods,
        if(currency = 'USD', revenue - cost_of_goods, NULL) AS margin
    FROM {{order_facts}}
    JOIN {{order_lines}} USING (seq)
    JOIN {{current_variants}} USING (variant_id)
    JOIN {{cost_import}} USING (inventory_item_id)
    WHERE is_current AND is_sale AND current_quantity > 0
    GROUP BY currency, style_color
)
SELECT *, if(margin IS NULL, NULL, rank() OVER (ORDER BY margin DESC NULLS LAST)) AS margin_rank
FROM styles
