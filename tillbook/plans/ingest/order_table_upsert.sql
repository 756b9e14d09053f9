WITH versions AS (
    SELECT order_id, name, financial_status, fulfillment_status, subtotal,
           coalesce(len(tags), 0) AS tag_count, coalesce(len(lines), 0) AS line_count,
           fetched_at, true AS is_stored
    FROM {{current_orders}}
    UNION ALL
    (SELECT order_id, name, financial_status, fulfillment_status, subtotal,
            tag_count, line_count, landed_at, false
     FROM {{listed_orders}} JOIN landed_files USING (file_id)
     WHERE order_id IS NOT NULL
     QUALIFY row_number() OVER (
         PARTITION BY order_id ORDER BY landed_at DESC, file_id DESC, record_pos DESC) = 1)
)
SELECT
    order_id,
    if(count(*) OVER (PARTITION BY order_id) = 1,
       if(is_stored, 'kept', 'inserted'), if(is_stored, 'stale', 'updated')) AS action,
    * EXCLUDE (order_id, is_stored)
FROM versions
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, is_stored DESC) = 1
