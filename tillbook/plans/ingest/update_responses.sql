SELECT
    *,
    doc -> if(kind = 'stock_update', '$.data.inventorySetOnHandQuantities',
              '$.data.inventoryItemUpdate') AS payload,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
         WHEN doc IS NULL THEN 'undecodable'
         WHEN coalesce(json_type(payload), 'NULL') = 'NULL' THEN 'no_data'
         WHEN json_array_length(payload, '$.userErrors') > 0 THEN 'user_error'
         WHEN kind = 'stock_update' AND (payload ->> 'inventoryAdjustmentGroup') IS NULL
             THEN 'no_adjustment'
         ELSE 'applied' END AS outcome,
    outcome IN ('http_error', 'undecodable', 'no_data', 'user_error') AS failed
FROM {{landed_documents}}
WHERE kind IN ('stock_update', 'cost_update')
