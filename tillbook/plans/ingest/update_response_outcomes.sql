WITH listed AS (
    SELECT *, payload -> '$.inventoryAdjustmentGroup.changes[*]' AS reported,
           if(outcome = 'applied' AND kind = 'stock_update' AND len(reported) > 0, reported, [NULL])
               AS changes
    FROM {{update_responses}}
)
SELECT
    file_id, generate_subscripts(changes, 1) - 1 AS change_pos, kind, subject_id, outcome,
    if(outcome = 'user_error', payload ->> '$.userErrors[0].message', NULL) AS error_message,
    unnest(changes) ->> 'name' AS change_name, (unnest(changes) ->> 'delta')::BIGINT AS delta
FROM listed
