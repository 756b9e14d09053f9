WITH synced AS (SELECT inventory_item_id, quantity FROM {{stock_sync}}), zeroed AS (
    SELECT DISTINCT first_item_id AS inventory_item_id, 0 AS zero
    FROM {{unlisted_variants}} LEFT JOIN synced USING (inventory_item_id)
    WHERE coalesce(quantity, inventory_quantity) > 0
    QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY seq DESC) = 1 AND action = 'zero'
)
SELECT
    variant_id, inventory_item_id, inventory_quantity AS quantity_before,
    coalesce(zero, quantity, inventory_quantity) AS quantity_after,
    CASE WHEN zero = 0 THEN 'audit' WHEN quantity IS NOT NULL THEN 'feed' ELSE 'none' END AS set_by
FROM {{current_variants}}
LEFT JOIN synced USING (inventory_item_id)
LEFT JOIN zeroed USING (inventory_item_id)
